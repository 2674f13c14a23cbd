"""Text cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points that Python's `str.strip` removes. Spark's `trim` only removes U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace from a column, keeping zero-width characters.

    Trimming a character set is slow, so skip it for text that starts and ends with visible ASCII.
    """
    text = F.col(name)
    is_trimmed = F.expr(
        f"`{name}` >= '!' AND `{name}` <= '~'"
        f" AND substring(CAST(`{name}` AS BINARY), -1) BETWEEN X'21' AND X'7E'"
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))
