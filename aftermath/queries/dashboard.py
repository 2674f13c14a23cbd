"""Dashboard and drill-down queries."""

from pyspark.sql import DataFrame, SparkSession

from aftermath.jobs import reports
from aftermath.operators import dashboard, drilldowns, estimates
from aftermath.plans.staging import get_scratch_dir
from aftermath.queries.folder import DataFolder
from aftermath.streaming.incidents import stream_totals


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard from the CSV exports: KPIs, yearly series and attack distribution."""
    data = DataFolder(spark, data_dir)
    return reports.dashboard_report(
        spark,
        incidents=data.path("incident_csv_lines"),
        clustered=data.path("clustered_csv_lines"),
        output=get_scratch_dir(spark),
    ).read("panels")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs and their display labels."""
    data = DataFolder(spark, data_dir)
    return dashboard.compute_kpis(
        data.read("incidents"), data.read("clustered_incidents")
    )


def yearly_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total financial loss per year."""
    return dashboard.yearly_loss(DataFolder(spark, data_dir).read("incidents"))


def yearly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per year."""
    return dashboard.yearly_incidents(DataFolder(spark, data_dir).read("incidents"))


def attack_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per attack type, most frequent first."""
    return dashboard.distribution(
        DataFolder(spark, data_dir).read("incidents"), "attack_type"
    )


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted values that the entry form offers for each dimension."""
    return dashboard.get_dimension_values(DataFolder(spark, data_dir).read("incidents"))


def dimension_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each value of each dimension."""
    return drilldowns.dimension_breakdown(DataFolder(spark, data_dir).read("incidents"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI cube over year, country, attack type and industry."""
    incidents = DataFolder(spark, data_dir).path("incidents")
    return reports.build_cube(
        spark, incidents=incidents, output=get_scratch_dir(spark)
    ).read("cube")


def attack_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year trends in count, share and loss for each attack type."""
    return drilldowns.attack_trends(DataFolder(spark, data_dir).read("incidents"))


def costliest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten incidents by loss for each country and year."""
    return drilldowns.costliest_incidents(DataFolder(spark, data_dir).read("incidents"))


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail percentiles of resolution time per country."""
    return drilldowns.resolution_percentiles(
        DataFolder(spark, data_dir).read("incidents")
    )


def approx_impact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of loss, users and hours per attack type."""
    return estimates.estimate_impact_quantiles(
        DataFolder(spark, data_dir).read("incidents")
    )


def approx_scenario_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct attack scenarios."""
    return estimates.estimate_scenario_counts(
        DataFolder(spark, data_dir).read("incidents")
    )


def frequent_attack_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attack, industry, source, vulnerability and defence patterns with support >= 0.1%."""
    return estimates.find_frequent_patterns(
        DataFolder(spark, data_dir).read("incidents")
    )


def stream_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all incidents as a stream and return the final dashboard totals."""
    feed = DataFolder(spark, data_dir).feed("incidents")
    return stream_totals(spark, feed, output=get_scratch_dir(spark)).read("totals")
