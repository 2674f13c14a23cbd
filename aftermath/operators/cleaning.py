"""Clean and validate the intake feed, in which every report field arrives as a string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.functions.numbers import parse_number
from aftermath.functions.text import strip
from aftermath.functions.times import utc_day
from aftermath.operators.validation import error_list, has_errors, is_allowed
from aftermath.plans.ranking import get_latest_per_key
from aftermath.plans.staging import with_columns_evaluated_once
from aftermath.schemas import (
    DIMENSIONS,
    DOUBLE,
    HOURS,
    INCIDENT_FIELDS,
    LONG,
    LOSS,
    USERS,
    YEAR,
)

ERROR_TYPES = ("missing", "unreadable", "out_of_range")

# Parse the year as a long so that a very large value is out of range rather than unreadable.
_NUMBER_TYPES = {YEAR: LONG, LOSS: DOUBLE, USERS: LONG, HOURS: DOUBLE}


def validate_reports(reports: DataFrame) -> DataFrame:
    """Trim and cast each report's ten fields, and add an `errors` column.

    For invalid reports, `received` preserves the raw field values.
    """
    field_errors = {
        "incident_id": F.when(F.isnull("incident_id"), "missing"),
        **{name: F.col(f"{name}_fault") for name in INCIDENT_FIELDS},
    }
    raw_fields = F.struct(
        *[F.col(f"{name}_received").alias(name) for name in INCIDENT_FIELDS]
    )
    return with_columns_evaluated_once(
        _with_field_errors(reports), {"errors": error_list(field_errors)}
    ).select(
        "incident_id",
        "report_id",
        "reported_at",
        *INCIDENT_FIELDS,
        "errors",
        F.when(has_errors(), raw_fields).alias("received"),
    )


def cleaned_incidents(validated_reports: DataFrame) -> DataFrame:
    """Return the latest valid report for each incident, ignoring any later invalid reports."""
    valid_reports = validated_reports.filter(~has_errors()).drop("errors", "received")
    typed_reports = valid_reports.withColumn(YEAR, F.col(YEAR).try_cast("int"))
    return get_latest_per_key(
        typed_reports, ["incident_id"], ["reported_at", "report_id"]
    )


def unacceptable_reports(validated_reports: DataFrame) -> DataFrame:
    """Return deduplicated invalid reports with their raw values and validation errors."""
    invalid_reports = validated_reports.filter(has_errors())
    return invalid_reports.select(
        "report_id", "incident_id", "reported_at", "received.*", "errors"
    ).distinct()


def audit_data_quality(reports: DataFrame) -> DataFrame:
    """Count distinct reports with each error type or with whitespace padding, per day and field.

    Deduplication shuffles only the validation results. Reports are then aggregated into each day's
    few result combinations before those are unpivoted into one row per field.
    """
    error_columns = [f"{name}_fault" for name in INCIDENT_FIELDS]
    padding_flags = {
        f"{name}_padded": F.col(f"{name}_received") != F.col(f"{name}_text")
        for name in INCIDENT_FIELDS
    }
    pattern_counts = (
        _with_field_errors(reports)
        .withColumns({"report_day": utc_day("reported_at"), **padding_flags})
        .select("report_id", "report_day", *error_columns, *padding_flags)
        .distinct()
        .groupBy("report_day", *error_columns, *padding_flags)
        .agg(F.count("*").alias("reports"))
    )
    stack_args = ", ".join(
        f"'{name}', {name}_fault, {name}_padded" for name in INCIDENT_FIELDS
    )

    def count_reports(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("reports")).otherwise(0)).alias(
            f"{name}_count"
        )

    return (
        pattern_counts.selectExpr(
            "report_day",
            "reports",
            f"stack({len(INCIDENT_FIELDS)}, {stack_args}) AS (field, fault, padded)",
        )
        .groupBy("report_day", "field")
        .agg(
            *[
                count_reports(F.col("fault") == error_type, error_type)
                for error_type in ERROR_TYPES
            ],
            count_reports(F.isnull("fault"), "ok"),
            count_reports(F.col("padded"), "padded"),
        )
    )


def _with_field_errors(reports: DataFrame) -> DataFrame:
    """Clean each field in place and add its `_received`, `_text` and `_fault` columns."""
    trimmed_reports = reports.withColumns(
        {
            **{f"{name}_received": F.col(name) for name in INCIDENT_FIELDS},
            **{f"{name}_text": strip(name) for name in INCIDENT_FIELDS},
        }
    )
    parsed_numbers = {
        name: parse_number(F.col(f"{name}_text"), data_type)
        for name, data_type in _NUMBER_TYPES.items()
    }
    return (
        with_columns_evaluated_once(trimmed_reports, parsed_numbers)
        .withColumns({name: F.col(f"{name}_text") for name in DIMENSIONS})
        .withColumns({f"{name}_fault": _fault(name) for name in INCIDENT_FIELDS})
    )


def _fault(field: str) -> Column:
    error_type = F.when(F.coalesce(f"{field}_text", F.lit("")) == "", "missing")
    if field in DIMENSIONS:
        return error_type
    return error_type.when(F.isnull(field), "unreadable").when(
        ~is_allowed(field), "out_of_range"
    )
