"""Dashboard metrics. No validation is applied, so every stored incident is included."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftermath.functions.aggregates import mean, total
from aftermath.functions.labels import format_count, format_duration, loss_label
from aftermath.plans.ranking import with_position
from aftermath.schemas import DIMENSIONS, HOURS, LOSS, PROFILE_ID, PROFILE_NAME, YEAR

IMPACT_COLUMNS = (
    PROFILE_NAME,
    "incident_count",
    "avg_financial_loss_million",
    "avg_affected_users",
    "common_attack_type",
)


def incident_count() -> Column:
    return F.count("*").alias("incident_count")


def total_financial_loss() -> Column:
    return total(LOSS).alias("total_financial_loss")


def average_resolution_time() -> Column:
    return mean(HOURS).alias("average_resolution_time")


def total_risk_profiles(clustered_incidents: DataFrame) -> Column:
    """Return the exact count of distinct profile IDs as a scalar subquery."""
    return clustered_incidents.agg(F.count_distinct(PROFILE_ID)).scalar()


def compute_kpis(incidents: DataFrame, clustered_incidents: DataFrame) -> DataFrame:
    """Return a single row with the four KPIs and their display labels."""
    return (
        incidents.agg(
            incident_count(), total_financial_loss(), average_resolution_time()
        )
        .withColumnRenamed("incident_count", "total_incidents")
        .withColumns(
            {
                "total_risk_profiles": total_risk_profiles(clustered_incidents),
                "incidents_label": format_count(F.col("total_incidents")),
                "loss_label": loss_label(F.col("total_financial_loss")),
                "resolution_label": format_duration(
                    F.col("average_resolution_time"), "Hours"
                ),
            }
        )
    )


def yearly_loss(incidents: DataFrame) -> DataFrame:
    """Return the total loss for each year in the data, numbered in ascending year order."""
    return _aggregate_by_year(incidents, total_financial_loss())


def yearly_incidents(incidents: DataFrame) -> DataFrame:
    """Return the incident count for each year in the data, numbered in ascending year order."""
    return _aggregate_by_year(incidents, incident_count())


def distribution(incidents: DataFrame, column: str) -> DataFrame:
    """Count incidents per non-null value of `column`, ranked by descending frequency."""
    counts = incidents.filter(F.isnotnull(column)).groupBy(column).agg(incident_count())
    return with_position(counts, [F.desc("incident_count"), column])


def unpivot_dimensions(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot the six dimension columns into `dimension` and `value` rows, dropping nulls."""
    unpivoted = df.unpivot(
        list(passthrough_columns), list(DIMENSIONS), "dimension", "value"
    )
    return unpivoted.filter("value IS NOT NULL")


def get_dimension_values(incidents: DataFrame) -> DataFrame:
    """Return each dimension's distinct values in code point order, as entry form options."""
    return with_position(
        unpivot_dimensions(incidents).distinct(), ["value"], within=["dimension"]
    )


def compute_panel_totals(incidents: DataFrame) -> DataFrame:
    """Aggregate KPIs overall, per year and per attack type in one pass. Supports streaming."""
    panel_labels = F.stack(
        F.lit(3),
        *(F.lit("all"), F.lit("all")),
        *(F.lit("year"), F.col(YEAR).cast("string")),
        *(F.lit("attack_type"), F.col("attack_type")),
    )
    return (
        incidents.select(panel_labels.alias("panel", "label"), LOSS, HOURS)
        .filter("label IS NOT NULL")
        .groupBy("panel", "label")
        .agg(incident_count(), total_financial_loss(), average_resolution_time())
    )


def build_dashboard_panels(
    totals: DataFrame, clustered_incidents: DataFrame
) -> DataFrame:
    """Reshape `compute_panel_totals` output into four panels of labelled, numbered values."""

    def build_panel(
        source_panel: str, panel_name: str, value_column: str, sort_key: Column
    ) -> DataFrame:
        return totals.filter(F.col("panel") == source_panel).select(
            F.lit(panel_name).alias("panel"),
            "label",
            sort_key.cast("long").alias("sort_key"),
            F.col(value_column).cast("double").alias("value"),
        )

    kpi_aggregates = {
        "total_incidents": total("incident_count"),
        "total_financial_loss": F.zeroifnull(F.sum("total_financial_loss")),
        "average_resolution_time": F.max("average_resolution_time"),
    }
    kpi_names = [*kpi_aggregates, "total_risk_profiles"]
    kpi_panel = (
        totals.filter("panel = 'all'")
        .agg(*[agg_expr.alias(name) for name, agg_expr in kpi_aggregates.items()])
        .withColumn(
            "total_risk_profiles",
            total_risk_profiles(clustered_incidents).cast("double"),
        )
        .select(F.posexplode(F.map_from_arrays(F.lit(kpi_names), F.array(*kpi_names))))
        .selectExpr(
            "'kpi' AS panel", "key AS label", "CAST(pos AS LONG) AS sort_key", "value"
        )
    )
    panels = (
        kpi_panel.union(
            build_panel("year", "yearly_loss", "total_financial_loss", F.col("label"))
        )
        .union(
            build_panel("year", "yearly_incidents", "incident_count", F.col("label"))
        )
        .union(
            build_panel(
                "attack_type",
                "attack_distribution",
                "incident_count",
                -F.col("incident_count"),
            )
        )
    )
    ranked = with_position(panels, ["sort_key", "label"], within=["panel"])
    return ranked.select("panel", "label", "position", "value")


def build_risk_panels(
    clustered_incidents: DataFrame, profiles: DataFrame, order_columns: list[str]
) -> DataFrame:
    """Build the risk report: incident counts per profile name and stored profile impact metrics."""
    distribution_panel = distribution(clustered_incidents, PROFILE_NAME).withColumn(
        "panel", F.lit("distribution")
    )
    impact_panel = with_position(
        profiles.select(*order_columns, *IMPACT_COLUMNS), order_columns
    )
    return (
        impact_panel.withColumn("panel", F.lit("impact"))
        .unionByName(distribution_panel, allowMissingColumns=True)
        .select("panel", "position", *IMPACT_COLUMNS)
    )


def _aggregate_by_year(incidents: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate and number rows by year. There are few years, so a global window is safe."""
    yearly_totals = incidents.filter(F.isnotnull(YEAR)).groupBy(YEAR).agg(agg_expr)
    return yearly_totals.withColumn(
        "position", F.row_number().over(Window.orderBy(YEAR))
    )
