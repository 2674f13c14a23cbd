"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often it is referenced.

    Spark interprets the result instead of using codegen. For a large expression evaluated on few
    rows, this keeps the generated method small enough for the JVM to compile.
    """
    return F.get(F.transform(F.array(value), func), 0)
