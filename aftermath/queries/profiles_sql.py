"""DuckDB SQL equivalents of the queries in `queries.profiles`."""

from aftermath.queries.intake_sql import CLUSTERED_RECORDS, PROFILE_RECORDS
from aftermath.queries.shared_sql import (
    MEAN_LOSS,
    is_finite_non_negative,
    unpivot_dimensions,
)

_HAS_IMPACT = (
    f"{is_finite_non_negative('financial_loss_million')} AND affected_users >= 0"
)
_MEMBERS = "(FROM clustered_incidents WHERE risk_profile_id IS NOT NULL)"


def _standardized_coordinates(loss_col: str, users_col: str) -> str:
    return f"""
        IF(loss_varies, (ln(1 + abs({loss_col})) - loss_mean) / loss_deviation, 0) AS x,
        IF(users_vary, (ln(1 + abs({users_col}::DOUBLE)) - users_mean) / users_deviation, 0) AS y"""


def _points_cte(table: str) -> str:
    return f"""
    known AS MATERIALIZED (
        SELECT *, row_number() OVER () AS point FROM {table} WHERE {_HAS_IMPACT}
    ),
    scale AS (
        SELECT avg(l) AS loss_mean, stddev_pop(l) AS loss_deviation, min(l) < max(l) AS loss_varies,
            avg(u) AS users_mean, stddev_pop(u) AS users_deviation, min(u) < max(u) AS users_vary
        FROM (
            SELECT ln(1 + financial_loss_million) AS l, ln(1 + affected_users::DOUBLE) AS u
            FROM known
        )
    ),
    points AS MATERIALIZED (
        SELECT known.*, {_standardized_coordinates("financial_loss_million", "affected_users")} FROM known, scale
    )"""


def _nearest_centroid_query(centroids_table: str) -> str:
    return f"""
        SELECT p.*, c.risk_profile_id, (p.x - c.x) ^ 2 + (p.y - c.y) ^ 2 AS squared
        FROM points AS p LEFT JOIN {centroids_table} AS c ON true
        QUALIFY row_number() OVER (PARTITION BY point ORDER BY squared, risk_profile_id) = 1"""


def _updated_centroids_cte(step: int) -> str:
    return f"""
    centres_{step} AS MATERIALIZED (
        SELECT risk_profile_id, coalesce(avg(p.x), c.x) AS x, coalesce(avg(p.y), c.y) AS y
        FROM centres_{step - 1} AS c
        LEFT JOIN ({_nearest_centroid_query(f"centres_{step - 1}")}) AS p USING (risk_profile_id)
        GROUP BY risk_profile_id, c.x, c.y
    )"""


def _most_frequent(column: str) -> str:
    return f"""(
        SELECT {column} FROM clustered_incidents AS m
        WHERE m.risk_profile_id = c.risk_profile_id AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
    )"""


_STORED_CENTROIDS_CTE = f"""{_points_cte("incidents")},
centres_0 AS (
    SELECT risk_profile_id, {_standardized_coordinates("avg_financial_loss_million", "avg_affected_users")}
    FROM cluster_profiles, scale
    WHERE {is_finite_non_negative("avg_financial_loss_million")} AND {is_finite_non_negative("avg_affected_users")}
)"""

RISK_PROFILE_REPORT = f"""
WITH {CLUSTERED_RECORDS}, {PROFILE_RECORDS}
SELECT 'impact' AS panel, row_number() OVER (ORDER BY file_id, line_no)::INT AS position,
    risk_profile_name, incident_count, avg_financial_loss_million, avg_affected_users,
    common_attack_type
FROM profile_records
UNION ALL
SELECT 'distribution', row_number() OVER (ORDER BY count(*) DESC, risk_profile_name)::INT,
    risk_profile_name, count(*), NULL, NULL, NULL
FROM clustered_records WHERE risk_profile_name IS NOT NULL GROUP BY risk_profile_name
"""

NAME_RISK_PROFILES = f"""
WITH counted AS (FROM {_MEMBERS} WHERE {_HAS_IMPACT}),
names AS (
    SELECT risk_profile_id,
        IF(avg(financial_loss_million) >= (SELECT avg(financial_loss_million) FROM counted),
           'High loss', 'Low loss')
        || IF(avg(affected_users) >= (SELECT avg(affected_users) FROM counted),
              ', high reach', ', low reach') AS name
    FROM counted GROUP BY risk_profile_id
)
SELECT incident_id, risk_profile_id, name AS risk_profile_name
FROM clustered_incidents LEFT JOIN names USING (risk_profile_id)
"""

SUMMARIZE_PROFILES = f"""
SELECT risk_profile_id, {_most_frequent("risk_profile_name")} AS risk_profile_name,
    count(*) AS incident_count, {MEAN_LOSS} AS avg_financial_loss_million,
    avg(affected_users) AS avg_affected_users, {_most_frequent("attack_type")} AS common_attack_type
FROM {_MEMBERS} AS c GROUP BY risk_profile_id
"""

PROFILE_DISTRIBUTION = """
SELECT risk_profile_name, count(*) AS incident_count,
    row_number() OVER (ORDER BY count(*) DESC, risk_profile_name)::INT AS position
FROM clustered_incidents WHERE risk_profile_name IS NOT NULL GROUP BY risk_profile_name
"""

PROFILE_COMPOSITION = f"""
SELECT risk_profile_id, dimension, value, n AS incident_count,
    n / sum(n) OVER in_profile AS share,
    share / (sum(n) OVER (PARTITION BY dimension, value) / sum(n) OVER (PARTITION BY dimension))
        AS lift,
    row_number() OVER (in_profile ORDER BY n DESC, value)::INT AS position
FROM (
    SELECT risk_profile_id, dimension, value, count(*) AS n FROM {unpivot_dimensions(_MEMBERS)}
    GROUP BY ALL
)
WINDOW in_profile AS (PARTITION BY risk_profile_id, dimension)
"""

PROFILE_SILHOUETTE = f"""
WITH {_points_cte(_MEMBERS)},
distances AS (
    SELECT p.point, p.risk_profile_id, q.risk_profile_id = p.risk_profile_id AS is_own,
        avg((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) FILTER (p.point <> q.point)
            AS mean_distance
    FROM points AS p, points AS q GROUP BY p.point, p.risk_profile_id, q.risk_profile_id
),
silhouettes AS (
    SELECT risk_profile_id, max(mean_distance) FILTER (is_own) AS a,
        min(mean_distance) FILTER (NOT is_own) AS b,
        coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
    FROM distances GROUP BY point, risk_profile_id
)
SELECT risk_profile_id, count(*) AS incident_count, avg(silhouette) AS mean_silhouette,
    count(*) FILTER (silhouette < -0.000001) AS misplaced_count
FROM silhouettes GROUP BY risk_profile_id
"""

ASSIGN_TO_STORED_PROFILES = f"""
WITH {_STORED_CENTROIDS_CTE}
SELECT incident_id, risk_profile_id, risk_profile_name, sqrt(squared) AS distance
FROM ({_nearest_centroid_query("centres_0")}) LEFT JOIN cluster_profiles USING (risk_profile_id)
"""

REFINE_STORED_PROFILES = f"""
WITH {_STORED_CENTROIDS_CTE}, {", ".join(map(_updated_centroids_cte, range(1, 10)))}
SELECT risk_profile_id, count(*) AS incident_count,
    avg(financial_loss_million) AS avg_financial_loss_million,
    avg(affected_users) AS avg_affected_users,
    avg(ln(1 + financial_loss_million)) AS centre_loss,
    avg(ln(1 + affected_users::DOUBLE)) AS centre_users,
    count(*) * (var_pop(x) + var_pop(y)) AS squared_distance
FROM ({_nearest_centroid_query("centres_9")}) WHERE risk_profile_id IS NOT NULL GROUP BY risk_profile_id
"""

RECONCILE_PROFILE_SUMMARY = f"""
SELECT risk_profile_id,
    CASE WHEN s.risk_profile_id IS NULL THEN 'not_stored'
         WHEN a.risk_profile_id IS NULL THEN 'no_incidents'
         WHEN s.n = a.n
             AND (abs(s.loss - a.loss) <= 0.01 OR coalesce(s.loss, a.loss) IS NULL)
             AND (abs(s.users - a.users) <= 0.01 OR coalesce(s.users, a.users) IS NULL)
             THEN 'current'
         ELSE 'stale' END AS status,
    s.n AS stored_count, a.n AS actual_count, s.loss AS stored_avg_loss, a.loss AS actual_avg_loss,
    s.users AS stored_avg_users, a.users AS actual_avg_users
FROM (
    SELECT risk_profile_id, incident_count AS n, avg_financial_loss_million AS loss,
        avg_affected_users AS users
    FROM cluster_profiles
) AS s FULL JOIN (
    SELECT risk_profile_id, count(*) AS n, {MEAN_LOSS} AS loss, avg(affected_users) AS users
    FROM {_MEMBERS} GROUP BY risk_profile_id
) AS a USING (risk_profile_id)
"""

RECONCILE_CLUSTERED_INCIDENTS = """
SELECT incident_id,
    CASE WHEN count(i.incident_id) = 0 THEN 'orphan'
         WHEN count(risk_profile_id) = 0 THEN 'unassigned'
         WHEN count(DISTINCT risk_profile_id) > 1 THEN 'conflict'
         WHEN bool_or(c.financial_loss_million IS DISTINCT FROM i.financial_loss_million
                      OR c.affected_users IS DISTINCT FROM i.affected_users) THEN 'stale'
         ELSE 'current' END AS status,
    count(c.incident_id) AS clustered_rows, count(DISTINCT risk_profile_id) AS profile_count
FROM incidents AS i FULL JOIN clustered_incidents AS c USING (incident_id) GROUP BY 1
"""
