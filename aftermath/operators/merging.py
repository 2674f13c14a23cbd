"""Upsert cleaned reports into the stored incidents and incrementally update their totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.functions.aggregates import total
from aftermath.functions.numbers import is_finite, nan_to_null
from aftermath.plans.joins import prefilter_by_keys, get_newer_rows, upsert_rows
from aftermath.plans.staging import Sized, materialize, materialize_with_size
from aftermath.schemas import INCIDENT_FIELDS, LOSS, YEAR

# An incident's merge action, relative to the original table before any merge.
ACTION_KEPT = "kept"
ACTION_UPDATED = "updated"
ACTION_INSERTED = "inserted"

TOTALS_GROUP_KEYS = (YEAR, "attack_type")

# The per-incident state needed to maintain the totals.
MERGE_STATE_COLUMNS = (
    "incident_id",
    *TOTALS_GROUP_KEYS,
    LOSS,
    "updated_at",
    "report_id",
    "action",
)

# A sum at or below this fraction of the subtracted amount indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def get_changed_incidents(
    stored_incidents: DataFrame, cleaned_reports: DataFrame
) -> DataFrame:
    """Return the cleaned reports that insert a new incident or are newer than its stored row."""
    incoming = cleaned_reports.select(
        "incident_id",
        *INCIDENT_FIELDS,
        F.col("reported_at").alias("updated_at"),
        "report_id",
    )
    changes = get_newer_rows(
        incoming, stored_incidents, "incident_id", _version_key(), remember=["action"]
    )
    in_original_table = F.col("action").isin(ACTION_KEPT, ACTION_UPDATED)
    return changes.withColumn(
        "action", F.when(in_original_table, ACTION_UPDATED).otherwise(ACTION_INSERTED)
    )


def merge_incidents(
    stored_incidents: DataFrame, cleaned_reports: DataFrame
) -> DataFrame:
    """Upsert the cleaned reports into the stored incidents and return the merged table.

    The stored table is not shuffled as long as the changed IDs are small enough to broadcast.
    """
    incoming = materialize_with_size(cleaned_reports)
    changes = get_changed_incidents(
        prefilter_by_keys(stored_incidents, incoming.ids("incident_id")), incoming.rows
    )
    return upsert_rows(stored_incidents, materialize_with_size(changes), "incident_id")


def build_initial_merge_state(stored_incidents: DataFrame) -> DataFrame:
    """Return the stored incidents as the baseline state for tracking later changes."""
    return stored_incidents.withColumn("action", F.lit(ACTION_KEPT)).select(
        *MERGE_STATE_COLUMNS
    )


def compute_initial_totals(incidents: DataFrame) -> DataFrame:
    """Compute the baseline incident count and loss per year and attack type."""
    return (
        incidents.dropna(subset=list(TOTALS_GROUP_KEYS))
        .groupBy(*TOTALS_GROUP_KEYS)
        .agg(
            F.count("*").alias("incident_count"),
            total(LOSS).alias("total_financial_loss"),
        )
        .withColumns(
            dict.fromkeys(("added_count", "removed_count"), F.lit(0).cast("long"))
        )
    )


def refreshed_totals(
    totals: DataFrame, stored_incidents: DataFrame, changes: Sized
) -> DataFrame:
    """Update the totals incrementally by subtracting replaced rows and adding changed rows.

    Subtracting an infinite or very large loss destroys the remaining sum's precision, so affected
    groups are recomputed. Empty groups are retained to preserve their `removed_count`.
    """
    group_keys = list(TOTALS_GROUP_KEYS)
    replaced_rows = stored_incidents.join(
        changes.ids("incident_id").for_join(), "incident_id", "left_semi"
    )
    sum_columns = (
        "incident_count",
        "total_financial_loss",
        "added_count",
        "removed_count",
        "taken_out",
    )
    loss = F.col("total_financial_loss")
    subtracted_loss = F.col("taken_out")
    is_empty_group = F.col("incident_count") == 0
    updated_totals = materialize(
        totals.withColumn("taken_out", F.lit(0.0))
        .unionByName(_signed_deltas(changes.rows, sign=1))
        .unionByName(_signed_deltas(replaced_rows, sign=-1))
        .groupBy(*group_keys)
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .withColumn("total_financial_loss", F.when(is_empty_group, 0.0).otherwise(loss))
    )
    retains_precision = is_finite(loss) & (
        F.abs(loss) > subtracted_loss * _CANCELLATION_THRESHOLD
    )
    is_accurate = is_empty_group | (subtracted_loss == 0) | retains_precision
    if updated_totals.filter(~is_accurate).isEmpty():
        return updated_totals.drop("taken_out")

    merged_incidents = upsert_rows(stored_incidents, changes, "incident_id")
    recomputed_totals = merged_incidents.groupBy(*group_keys).agg(
        total(LOSS).alias("afresh")
    )
    corrected_loss = F.when(is_accurate, loss).otherwise(F.zeroifnull("afresh"))
    return (
        updated_totals.join(recomputed_totals, group_keys, "left")
        .withColumn("total_financial_loss", corrected_loss)
        .drop("taken_out", "afresh")
    )


def _version_key() -> Column:
    """Order versions by `updated_at`. Ties prefer the original row, then the higher `report_id`."""
    return F.struct(
        "updated_at", F.isnull("report_id").alias("is_original"), "report_id"
    )


def _signed_deltas(incidents: DataFrame, sign: int) -> DataFrame:
    """Return each row's delta to its group's totals when added (sign 1) or removed (sign -1)."""
    loss = F.zeroifnull(nan_to_null(LOSS))
    is_original = F.col("action") == ACTION_KEPT
    return incidents.dropna(subset=list(TOTALS_GROUP_KEYS)).select(
        *TOTALS_GROUP_KEYS,
        F.lit(sign).alias("incident_count"),
        (loss * sign).alias("total_financial_loss"),
        F.when(is_original, 0).otherwise(sign).alias("added_count"),
        is_original.cast("int").alias("removed_count"),
        (F.abs(loss) if sign < 0 else F.lit(0.0)).alias("taken_out"),
    )
