"""DuckDB reference SQL for the `queries.scoring` queries that do not depend on a trained model."""

from aftermath.queries.shared_sql import DECODED_REQUESTS, format_two_decimals

_HOURS_AND_DAYS = f"""
    {format_two_decimals("h")}::DOUBLE AS predicted_resolution_hours,
    {format_two_decimals("h / 24")}::DOUBLE AS predicted_resolution_days
"""

_CLAMPED_SCORES = """(
    SELECT DISTINCT * EXCLUDE (raw_hours),
        CASE WHEN isnan(raw_hours) OR raw_hours <= 0 THEN 0
             WHEN isfinite(raw_hours) THEN raw_hours END AS h
    FROM raw_scores
)"""

SCORE_WITH_SUPPLIED_MODEL = f"""
WITH {DECODED_REQUESTS},
predicted AS (
    SELECT request_id, greatest(0,
        20 - 2.5::DOUBLE * years_since_2015 + 6 * log_financial_loss + log_affected_users
        + loss_per_user_usd / 1e6 + IF(attack_type = 'Ransomware', 12, 0)) AS h
    FROM scorable
)
SELECT request_id, status, {_HOURS_AND_DAYS} FROM outcomes LEFT JOIN predicted USING (request_id)
"""

UNANSWERED_REQUESTS = f"""
WITH {DECODED_REQUESTS}
SELECT request_id, caller_id, sent_at, body,
    IF(outcomes.status = 'rejected', 'rejected', 'failed') AS status,
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN outcomes.status = 'rejected' THEN 'invalid'
         WHEN outcomes.status = 'failed' THEN 'non_finite_feature'
         WHEN attack_source = 'Contractor' THEN 'no_prediction'
         WHEN attack_source = 'Lone Actor' THEN 'infinite_prediction' END AS reason
FROM outcomes LEFT JOIN (SELECT request_id, attack_source FROM scorable) USING (request_id)
WHERE reason IS NOT NULL
"""

FORMAT_PREDICTIONS = f"""
SELECT score_id, {_HOURS_AND_DAYS}, 'Random Forest' AS model, 'hours' AS unit,
    {format_two_decimals("h")} || ' Hours' AS hours_label,
    {format_two_decimals("h / 24")} || ' Days' AS days_label
FROM {_CLAMPED_SCORES}
"""

UPSERT_LATEST_PREDICTIONS = f"""
SELECT incident_id, score_id, release_id, scored_at, {_HOURS_AND_DAYS}
FROM {_CLAMPED_SCORES} WHERE incident_id IS NOT NULL AND h IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY scored_at DESC, score_id DESC) = 1
"""
