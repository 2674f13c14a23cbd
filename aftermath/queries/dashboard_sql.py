"""DuckDB SQL equivalents of the queries in `queries.dashboard`."""

from aftermath.queries.intake_sql import CLUSTERED_RECORDS, INCIDENT_RECORDS
from aftermath.queries.shared_sql import (
    MEAN_HOURS,
    TOTAL_LOSS,
    is_finite_non_negative,
    unpivot_dimensions,
    expand_template,
    strip_whitespace,
    format_two_decimals,
)
from aftermath.schemas import DIMENSIONS

_AGGREGATES = f"""
    count(*) AS incident_count, {TOTAL_LOSS} AS total_financial_loss,
    {MEAN_HOURS} AS average_resolution_time
"""
_FILTERS = ("year", "country", "attack_type", "target_industry")

DASHBOARD_REPORT = f"""
WITH {INCIDENT_RECORDS}, {CLUSTERED_RECORDS}
SELECT 'kpi' AS panel, 'total_incidents' AS label, 1 AS position, count(*)::DOUBLE AS value
FROM incident_records
UNION ALL SELECT 'kpi', 'total_financial_loss', 2, {TOTAL_LOSS} FROM incident_records
UNION ALL SELECT 'kpi', 'average_resolution_time', 3, {MEAN_HOURS} FROM incident_records
UNION ALL
SELECT 'kpi', 'total_risk_profiles', 4, count(DISTINCT risk_profile_id) FROM clustered_records
UNION ALL
SELECT 'yearly_loss', year::VARCHAR, row_number() OVER (ORDER BY year)::INT, {TOTAL_LOSS}
FROM incident_records WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT 'yearly_incidents', year::VARCHAR, row_number() OVER (ORDER BY year)::INT, count(*)
FROM incident_records WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT 'attack_distribution', attack_type,
    row_number() OVER (ORDER BY count(*) DESC, attack_type)::INT, count(*)
FROM incident_records WHERE attack_type IS NOT NULL GROUP BY attack_type
"""

DASHBOARD_KPIS = f"""
SELECT incident_count AS total_incidents, total_financial_loss, average_resolution_time,
    (SELECT count(DISTINCT risk_profile_id) FROM clustered_incidents) AS total_risk_profiles,
    format('{{:,}}', incident_count) AS incidents_label,
    CASE WHEN isfinite(total_financial_loss) THEN format('${{:,.2f}}M', total_financial_loss)
        END AS loss_label,
    CASE WHEN isfinite(average_resolution_time)
        THEN {format_two_decimals("average_resolution_time")} || ' Hours' END AS resolution_label
FROM (SELECT {_AGGREGATES} FROM incidents)
"""

YEARLY_LOSS = f"""
SELECT year, {TOTAL_LOSS} AS total_financial_loss,
    row_number() OVER (ORDER BY year)::INT AS position
FROM incidents WHERE year IS NOT NULL GROUP BY year
"""

YEARLY_INCIDENTS = """
SELECT year, count(*) AS incident_count, row_number() OVER (ORDER BY year)::INT AS position
FROM incidents WHERE year IS NOT NULL GROUP BY year
"""

ATTACK_DISTRIBUTION = """
SELECT attack_type, count(*) AS incident_count,
    row_number() OVER (ORDER BY count(*) DESC, attack_type)::INT AS position
FROM incidents WHERE attack_type IS NOT NULL GROUP BY attack_type
"""

DIMENSION_VALUES = f"""
SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY value)::INT AS position
FROM {unpivot_dimensions("incidents")} GROUP BY dimension, value
"""

DIMENSION_BREAKDOWN = f"""
SELECT dimension, value, count(*) AS incident_count,
    count(*) / (SELECT count(*) FROM incidents) AS share, {TOTAL_LOSS} AS total_financial_loss,
    {MEAN_HOURS} AS average_resolution_time, avg(affected_users) AS avg_affected_users
FROM {unpivot_dimensions("incidents")} GROUP BY dimension, value
"""

DASHBOARD_CUBE = f"""
SELECT {expand_template("@", _FILTERS)}, {_AGGREGATES}
FROM incidents GROUP BY CUBE ({expand_template("@", _FILTERS)})
HAVING {expand_template("(grouping(@) = 1 OR @ IS NOT NULL)", _FILTERS, " AND ")}
"""

ATTACK_TRENDS = f"""
WITH cells AS (
    SELECT year, attack_type, count(*) AS n, {TOTAL_LOSS} AS loss FROM incidents
    WHERE year IS NOT NULL AND attack_type IS NOT NULL GROUP BY year, attack_type
)
SELECT c.year, c.attack_type, c.n AS incident_count,
    c.n / sum(c.n) OVER (PARTITION BY c.year) AS year_share, c.loss AS total_financial_loss,
    coalesce(p.n, 0) AS previous_count, (c.n - p.n) / p.n AS growth
FROM cells AS c
LEFT JOIN cells AS p ON p.attack_type = c.attack_type AND p.year = c.year::BIGINT - 1
"""

COSTLIEST_INCIDENTS = """
SELECT incident_id, country, year,
    row_number() OVER (place ORDER BY financial_loss_million DESC, incident_id)::INT AS position,
    attack_type, financial_loss_million,
    financial_loss_million / sum(financial_loss_million) OVER place AS loss_share
FROM incidents
WHERE country IS NOT NULL AND year IS NOT NULL
    AND isfinite(financial_loss_million) AND financial_loss_million > 0
WINDOW place AS (PARTITION BY country, year)
QUALIFY position <= 10
"""

RESOLUTION_PERCENTILES = f"""
SELECT country, len(hours) AS incident_count, list_avg(hours) AS mean_hours,
    {expand_template("hours[(@ * len(hours) + 99) // 100] AS p@_hours", ("50", "90", "99"))}
FROM (
    SELECT country, list_sort(list(resolution_time_hours)) AS hours FROM incidents
    WHERE country IS NOT NULL AND {is_finite_non_negative("resolution_time_hours")} GROUP BY country
)
"""

FREQUENT_ATTACK_PATTERNS = f"""
WITH patterns AS (
    SELECT {expand_template(strip_whitespace("@") + " AS @", DIMENSIONS[1:])}
    FROM incidents WHERE {expand_template("@ IS NOT NULL", DIMENSIONS[1:], " AND ")}
)
SELECT *, (SELECT count(*) FROM patterns) AS total_count
FROM (SELECT *, count(*) AS estimated_count FROM patterns GROUP BY ALL)
WHERE estimated_count * 1000 >= (SELECT count(*) FROM patterns)
"""

STREAM_DASHBOARD_TOTALS = f"""
SELECT 'all' AS panel, 'all' AS label, {_AGGREGATES} FROM incidents HAVING count(*) > 0
UNION ALL
SELECT 'year', year::VARCHAR, {_AGGREGATES} FROM incidents WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT 'attack_type', attack_type, {_AGGREGATES}
FROM incidents WHERE attack_type IS NOT NULL GROUP BY attack_type
"""
