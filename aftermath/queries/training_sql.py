"""DuckDB reference SQL for the `queries.training` queries that do not depend on a trained model."""

from aftermath.queries.shared_sql import (
    FEATURE_COLUMNS,
    HAS_FINITE_FEATURES,
    IS_VALID_REQUEST,
    NUMERIC_FEATURE_LIST,
    USABLE_INCIDENTS,
    unpivot_dimensions,
    expand_template,
)
from aftermath.schemas import DIMENSIONS, NUMERIC_FEATURES

BUILD_FEATURES = (
    f"SELECT incident_id, {FEATURE_COLUMNS} FROM incidents WHERE {IS_VALID_REQUEST}"
)

ENCODE_FEATURES = f"""
WITH {USABLE_INCIDENTS},
vocabulary AS (
    SELECT dimension, value,
        row_number() OVER (ORDER BY list_position({list(DIMENSIONS)}, dimension), value) - 1 AS slot
    FROM {unpivot_dimensions("usable")} GROUP BY dimension, value
),
entries AS (
    FROM (SELECT entry_id, {FEATURE_COLUMNS} FROM form_entries WHERE {IS_VALID_REQUEST})
    WHERE {HAS_FINITE_FEATURES}
)
SELECT entry_id, (SELECT count(*) + 4 FROM vocabulary)::INT AS width,
    coalesce(list(slot::INT ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots,
    (6 - count(slot))::INT AS unseen_count, {NUMERIC_FEATURE_LIST}
FROM {unpivot_dimensions("entries")} LEFT JOIN vocabulary USING (dimension, value)
GROUP BY entry_id, {NUMERIC_FEATURE_LIST}
"""

SELECT_FEATURES = f"""
WITH {USABLE_INCIDENTS},
cells AS (SELECT dimension, value, resolution_time_hours FROM {unpivot_dimensions("usable")}),
matrix AS (
    SELECT dimension || '=' || v.value AS feature, (c.value = v.value)::DOUBLE AS x,
        resolution_time_hours AS y
    FROM cells AS c JOIN (SELECT DISTINCT dimension, value FROM cells) AS v USING (dimension)
    {expand_template("UNION ALL SELECT '@', @, resolution_time_hours FROM usable", NUMERIC_FEATURES, " ")}
),
scores AS (
    SELECT feature, IF(min(x) < max(x) AND min(y) < max(y), corr(x, y) ^ 2, 0) AS score
    FROM matrix GROUP BY feature
)
SELECT feature, score, row_number() OVER (ORDER BY round(score, 12) DESC, feature)::INT AS position,
    position <= count(*) OVER () * 60 // 100 AS selected
FROM scores
"""
