"""DuckDB SQL equivalents of the queries in `queries.requests`."""

from aftermath.queries.shared_sql import (
    DECODED_REQUESTS,
    DIMENSION_LIST,
    IS_VALID_REQUEST,
    REQUEST_FIELD_LIST,
    USABLE_INCIDENTS,
    to_utc_date,
    unpivot_dimensions,
    expand_template,
)
from aftermath.schemas import DIMENSIONS, FEATURES, REQUEST_FIELDS

_VIOLATION_CASES = {
    **{name: f"WHEN {name} = '' THEN 'empty'" for name in DIMENSIONS},
    "year": "WHEN year NOT BETWEEN 2015 AND 2030 THEN 'range'",
    "financial_loss_million": (
        "WHEN financial_loss_million < 0 OR isnan(financial_loss_million) THEN 'range'"
    ),
    "affected_users": "WHEN affected_users < 0 THEN 'range'",
}

_FIELD_RULES = " UNION ALL ".join(
    f"""
    SELECT request_id, '{field}' AS field,
        CASE WHEN NOT list_contains(coalesce(keys, []), '{field}') THEN 'missing'
             WHEN {field} IS NULL THEN 'type' {violation_case} END AS rule
    FROM decoded WHERE is_object"""
    for field, violation_case in _VIOLATION_CASES.items()
)

PARSE_REQUESTS = f"""
WITH {DECODED_REQUESTS} SELECT request_id, is_object, {REQUEST_FIELD_LIST} FROM decoded
"""

REJECTED_REQUESTS = f"""
WITH {DECODED_REQUESTS}
SELECT * FROM ({_FIELD_RULES}) WHERE rule IS NOT NULL
UNION ALL SELECT request_id, 'body', 'malformed' FROM decoded WHERE NOT is_object
"""

VALID_REQUESTS = f"SELECT * FROM form_entries WHERE {IS_VALID_REQUEST}"

FILL_REQUEST_DEFAULTS = f"""
SELECT entry_id, {expand_template("coalesce(e.@, d.@) AS @", REQUEST_FIELDS)},
    {expand_template("(e.@ IS NULL AND d.@ IS NOT NULL)::INT", REQUEST_FIELDS, " + ")} AS filled_count
FROM form_entries AS e, (
    SELECT {expand_template("min(@) AS @", DIMENSIONS)},
        2024 AS year, 50.0 AS financial_loss_million, 100000 AS affected_users
    FROM incidents
) AS d
"""

REQUEST_OUTCOMES_BY_CALLER = f"""
WITH {DECODED_REQUESTS}
SELECT caller_id, {to_utc_date("sent_at")} AS request_day, count(*) AS request_count,
    sum(copies - 1)::BIGINT AS redelivery_count, count(*) FILTER (NOT is_object) AS malformed_count,
    count(*) FILTER (is_object AND status = 'rejected') AS invalid_count,
    count(*) FILTER (status = 'failed') AS failed_count,
    count(*) FILTER (status = 'scored') AS scorable_count
FROM outcomes GROUP BY ALL
"""

UNSEEN_CATEGORIES = f"""
WITH {DECODED_REQUESTS}, {USABLE_INCIDENTS}
SELECT dimension, value, count(*) AS request_count, count(DISTINCT caller_id) AS caller_count,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {unpivot_dimensions("valid")} ANTI JOIN {unpivot_dimensions("usable")} USING (dimension, value)
GROUP BY dimension, value
"""

FEATURE_DRIFT = f"""
WITH {DECODED_REQUESTS}, {USABLE_INCIDENTS},
binned AS (
    SELECT request_id IS NOT NULL AS is_request, {DIMENSION_LIST},
        years_since_2015::VARCHAR AS years_since_2015,
        floor(log_financial_loss)::VARCHAR AS log_financial_loss,
        floor(log_affected_users)::VARCHAR AS log_affected_users,
        floor(ln(1 + loss_per_user_usd))::VARCHAR AS loss_per_user_usd
    FROM (FROM usable UNION ALL BY NAME FROM scorable)
),
counts AS (
    SELECT feature, count(*) FILTER (NOT is_request) + 0.5::DOUBLE AS a,
        count(*) FILTER (is_request) + 0.5::DOUBLE AS b
    FROM (UNPIVOT binned ON {expand_template("@", FEATURES)} INTO NAME feature VALUE bin) GROUP BY feature, bin
),
shares AS (
    SELECT feature, a / sum(a) OVER whole AS p, b / sum(b) OVER whole AS q
    FROM counts WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, count(p) AS bin_count, coalesce(sum((q - p) * ln(q / p)), 0) AS drift
FROM unnest({list(FEATURES)}) AS features(feature) LEFT JOIN shares USING (feature) GROUP BY feature
"""

STREAM_REQUEST_FEATURES = (
    f"WITH {DECODED_REQUESTS} SELECT * EXCLUDE (caller_id) FROM scorable"
)

STREAM_REQUEST_VOLUME = f"""
WITH {DECODED_REQUESTS}
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start, count(*) AS request_count,
    count(*) FILTER (status = 'rejected') AS rejected_count,
    count(DISTINCT caller_id) AS caller_count
FROM outcomes GROUP BY window_start
"""
