"""DuckDB SQL equivalents of the queries in `queries.releases`."""

from aftermath.queries.shared_sql import (
    is_finite_non_negative,
    to_utc_date,
    unpivot_dimensions,
    strip_whitespace,
)

_RESOLVED = f"(FROM incidents WHERE {is_finite_non_negative('resolution_time_hours')})"

_PAIRS_CTE = f"""
pairs AS (
    SELECT *, greatest(raw_hours, 0) AS predicted, predicted - resolution_time_hours AS miss
    FROM (
        FROM raw_scores QUALIFY row_number() OVER (
            PARTITION BY release_id, incident_id ORDER BY scored_at DESC, score_id DESC
        ) = 1
    ) JOIN {_RESOLVED} USING (incident_id)
    WHERE isfinite(raw_hours)
)"""

_ERROR_METRICS = "sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae"
_MEANS = "avg(predicted) AS mean_predicted_hours, avg(resolution_time_hours) AS mean_actual_hours"

EVALUATE_RELEASES = f"""
WITH {_PAIRS_CTE}
SELECT release_id, count(*) AS pair_count, {_ERROR_METRICS},
    CASE WHEN count(DISTINCT resolution_time_hours) > 1
        THEN 1 - avg(miss * miss) / var_pop(resolution_time_hours) END AS r2,
    stddev_pop(resolution_time_hours) AS baseline_rmse
FROM pairs GROUP BY release_id
"""

ERROR_BY_SEGMENT = f"""
WITH {_PAIRS_CTE}
SELECT release_id, dimension, {strip_whitespace("value")} AS value, count(*) AS pair_count,
    {_MEANS}, {_ERROR_METRICS}
FROM {unpivot_dimensions("pairs")} GROUP BY 1, 2, 3
"""

PREDICTION_CALIBRATION = f"""
WITH {_PAIRS_CTE}
SELECT release_id,
    list_max([band FOR band IN range(0, 169, 12) IF band <= predicted])::INT AS band_start_hours,
    count(*) AS pair_count, {_MEANS},
    count(*) FILTER (resolution_time_hours > predicted) AS overrun_count
FROM pairs GROUP BY 1, 2
"""

COMPARE_RELEASES = f"""
WITH {_PAIRS_CTE}
SELECT a.release_id AS release_a, b.release_id AS release_b, count(*) AS shared_count,
    avg(abs(a.miss)) AS mae_a, avg(abs(b.miss)) AS mae_b,
    count(*) FILTER (abs(a.miss) < abs(b.miss)) AS a_wins,
    count(*) FILTER (abs(b.miss) < abs(a.miss)) AS b_wins
FROM pairs AS a JOIN pairs AS b ON a.incident_id = b.incident_id AND a.release_id < b.release_id
GROUP BY 1, 2
"""

STREAM_RELEASE_ERROR = f"""
SELECT release_id, {to_utc_date("scored_at")} AS score_day, count(*) AS score_count,
    count(miss) AS matched_count, {_ERROR_METRICS}
FROM (
    SELECT *, CASE WHEN isfinite(raw_hours) THEN greatest(raw_hours, 0) - resolution_time_hours END
        AS miss
    FROM (SELECT DISTINCT * FROM raw_scores) LEFT JOIN {_RESOLVED} USING (incident_id)
) GROUP BY 1, 2
"""
