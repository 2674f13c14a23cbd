"""Validation rules for prediction requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.schemas import (
    DIMENSIONS,
    FIRST_YEAR,
    HOURS,
    LAST_YEAR,
    LOSS,
    REQUEST_FIELDS,
    USERS,
    YEAR,
)

# Strings are validated before stripping, so whitespace-only values pass. Infinity also passes.
# NaN must be excluded explicitly, because Spark orders it above every number.
_FIELD_CONSTRAINTS = {
    **{name: f"{name} != ''" for name in DIMENSIONS},
    YEAR: f"{YEAR} >= {FIRST_YEAR} AND {YEAR} <= {LAST_YEAR}",
    USERS: f"{USERS} >= 0",
    LOSS: f"{LOSS} >= 0 AND NOT isnan({LOSS})",
    HOURS: f"{HOURS} >= 0 AND NOT isnan({HOURS})",
}

_ERRORS_TYPE = "array<struct<field: string, rule: string>>"


def is_allowed(field: str) -> Column:
    """Return whether a typed field satisfies its constraint, or null if the field is null."""
    return F.expr(_FIELD_CONSTRAINTS[field])


def is_valid_request() -> Column:
    """Return a predicate for rows whose nine request fields are all non-null and valid."""
    return F.expr(" AND ".join(_FIELD_CONSTRAINTS[field] for field in REQUEST_FIELDS))


def violated_rule(field: str, if_null: Column | str = "missing") -> Column:
    """Return the rule a typed field violates (`if_null`, 'empty' or 'range'), or null if valid."""
    rule = "empty" if field in DIMENSIONS else "range"
    return F.when(F.isnull(field), if_null).when(~is_allowed(field), rule)


def error_list(violations: Mapping[str, Column]) -> Column:
    """Build an array with a `(field, rule)` struct for each non-null violation."""
    errors = F.arrays_zip(F.lit(list(violations)), F.array(*violations.values())).cast(
        _ERRORS_TYPE
    )
    non_null_errors = F.filter(errors, lambda error: F.isnotnull(error["rule"]))
    return F.when(F.isnull(F.coalesce(*violations.values())), F.array()).otherwise(
        non_null_errors
    )


def with_errors(requests: DataFrame) -> DataFrame:
    """Add an `errors` array to typed requests. The array is empty for valid requests."""
    violations = {field: violated_rule(field) for field in REQUEST_FIELDS}
    return requests.withColumn("errors", error_list(violations))


def has_errors() -> Column:
    return F.size("errors") > 0
