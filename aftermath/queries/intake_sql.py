"""DuckDB SQL equivalents of the queries in `queries.intake`."""

from pyspark.sql.types import StructField, StructType

from aftermath import schemas
from aftermath.functions.csv_text import MISSING_TOKENS
from aftermath.queries.shared_sql import (
    DECODED_REQUESTS,
    INCIDENT_FIELD_LIST,
    IS_VALID_REQUEST,
    TOTAL_LOSS,
    is_finite_non_negative,
    to_utc_date,
    expand_template,
    parse_finite_double,
    strip_whitespace,
    parse_integer,
)
from aftermath.schemas import DIMENSIONS, INCIDENT_FIELDS

_CSV_FIELD = ',("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'
_QUOTED = """'^"((?:[^"]|"")*)"(.*)'"""


def csv_records_cte(cte_name: str, lines_table: str, schema: StructType) -> str:
    """Build CTEs that parse a table of CSV lines into typed records, exposed as `cte_name`."""

    def build_column_expr(field: StructField) -> str:
        raw_expr = f"texts[list_position(header, '{field.name}')]"
        trimmed_expr = f"trim({raw_expr}, ' ')"
        dtype = field.dataType.simpleString()
        expr_by_type = {"string": raw_expr, "double": parse_finite_double(trimmed_expr)}
        return f"{expr_by_type.get(dtype) or parse_integer(trimmed_expr, dtype)} AS {field.name}"

    return f"""
    {cte_name}_fields AS (
        SELECT file_id, line_no, [
            IF(f LIKE '"%',
               replace(regexp_extract(f, {_QUOTED}, 1), '""', '"')
                   || regexp_extract(f, {_QUOTED}, 2),
               f)
            FOR f IN regexp_extract_all(',' || line_text, '{_CSV_FIELD}', 1)
        ] AS fields
        FROM {lines_table}
        WHERE line_text <> '' AND regexp_full_match(',' || line_text, '({_CSV_FIELD})+')
    ),
    {cte_name}_texts AS MATERIALIZED (
        SELECT l.file_id, l.line_no, h.fields AS header,
            [IF(f IN {MISSING_TOKENS}, NULL, f) FOR f IN l.fields] AS texts
        FROM {cte_name}_fields AS l JOIN {cte_name}_fields AS h ON h.file_id = l.file_id AND h.line_no = 1
        WHERE l.line_no > 1 AND len(l.fields) <= len(h.fields)
    ),
    {cte_name} AS (
        SELECT file_id, line_no, {", ".join(map(build_column_expr, schema))},
            [h FOR h IN header IF h NOT IN {tuple(schema.names)}] AS other_names,
            [texts[i] FOR i IN range(1, len(header) + 1) IF header[i] NOT IN {tuple(schema.names)}]
                AS other_values
        FROM {cte_name}_texts
    )"""


INCIDENT_RECORDS = csv_records_cte(
    "incident_records", "incident_csv_lines", schemas.INCIDENT_RECORDS
)
CLUSTERED_RECORDS = csv_records_cte(
    "clustered_records", "clustered_csv_lines", schemas.CLUSTERED_INCIDENTS
)
PROFILE_RECORDS = csv_records_cte(
    "profile_records", "profile_csv_lines", schemas.CLUSTER_PROFILES
)

READ_INCIDENT_CSV = f"""
WITH {INCIDENT_RECORDS} SELECT * EXCLUDE (other_names, other_values) FROM incident_records
"""

READ_CLUSTERED_CSV = f"""
WITH {CLUSTERED_RECORDS} SELECT * EXCLUDE (other_names, other_values) FROM clustered_records
"""

READ_PROFILE_CSV = f"WITH {PROFILE_RECORDS} SELECT * FROM profile_records"

CSV_FILE_AUDIT = f"""
WITH {INCIDENT_RECORDS},
lines AS (
    SELECT l.*, f.fields, h.fields AS header
    FROM incident_csv_lines AS l LEFT JOIN incident_records_fields AS f USING (file_id, line_no)
    LEFT JOIN incident_records_fields AS h ON h.file_id = l.file_id AND h.line_no = 1
)
SELECT file_id, count(*) FILTER (line_no > 1 AND len(fields) <= len(header)) AS record_count,
    count(*) FILTER (line_no > 1 AND header IS NULL) AS no_header_count,
    count(header) FILTER (line_text = '') AS empty_count,
    count(header) FILTER (line_text <> '' AND fields IS NULL) AS unclosed_quote_count,
    count(*) FILTER (len(fields) > len(header)) AS surplus_fields_count,
    IF(header IS NULL, NULL, [c FOR c IN {schemas.INCIDENT_RECORDS.names} IF c NOT IN header])
        AS absent_columns,
    [h FOR h IN header IF h NOT IN {schemas.INCIDENT_RECORDS.names}] AS unknown_columns
FROM lines GROUP BY file_id, header
"""

EXPORT_INCIDENTS_CSV = f"""
SELECT coalesce(year::VARCHAR, 'unknown') AS year_label, count(*) AS row_count,
    sum({expand_template("(@ IS NULL)::INT", DIMENSIONS, " + ")})::BIGINT AS null_dimensions,
    sum({expand_template("coalesce(length(@), 0)", DIMENSIONS, " + ")})::BIGINT AS text_length,
    coalesce(sum(financial_loss_million) FILTER (isfinite(financial_loss_million)), 0)
        AS total_financial_loss
FROM incidents GROUP BY year
"""

_CLEANED_CTE = f"""
texts AS (
    SELECT DISTINCT * REPLACE ({expand_template(strip_whitespace("@") + " AS @", INCIDENT_FIELDS)})
    FROM incident_reports
),
typed AS MATERIALIZED (
    SELECT * REPLACE (
        {parse_integer("year", "INT")} AS year,
        {parse_finite_double("financial_loss_million")} AS financial_loss_million,
        {parse_integer("affected_users")} AS affected_users,
        {parse_finite_double("resolution_time_hours")} AS resolution_time_hours
    ) FROM texts
),
acceptable AS (
    FROM typed WHERE incident_id IS NOT NULL AND {IS_VALID_REQUEST} AND resolution_time_hours >= 0
),
cleaned AS (
    SELECT incident_id, report_id, reported_at, {INCIDENT_FIELD_LIST} FROM acceptable
    QUALIFY rank() OVER (PARTITION BY incident_id ORDER BY reported_at DESC, report_id DESC) = 1
)"""

_MERGED_CTE = f"""{_CLEANED_CTE},
changes AS (
    SELECT incident_id, {expand_template("c.@", INCIDENT_FIELDS)}, c.reported_at AS updated_at, c.report_id,
        IF(i.incident_id IS NULL, 'inserted', 'updated') AS action
    FROM cleaned AS c LEFT JOIN incidents AS i USING (incident_id)
    WHERE i.updated_at IS NULL OR i.updated_at < c.reported_at
),
merged AS MATERIALIZED (
    FROM changes
    UNION ALL
    SELECT *, NULL, 'kept' FROM incidents ANTI JOIN changes USING (incident_id)
)"""

CLEAN_INCIDENT_REPORTS = f"WITH {_CLEANED_CTE} SELECT * FROM cleaned"

_VALIDATION_CTE = f"""
cells AS (
    SELECT report_id, {to_utc_date("reported_at")} AS report_day, field, raw, {strip_whitespace("raw")} AS text
    FROM (SELECT DISTINCT * FROM incident_reports)
    UNPIVOT INCLUDE NULLS (raw FOR field IN ({INCIDENT_FIELD_LIST}))
),
verdicts AS (
    SELECT *,
        IF(field IN ('year', 'affected_users'), {parse_integer("text")}, {parse_finite_double("text")}) AS n,
        CASE WHEN coalesce(text, '') = '' THEN 'missing'
             WHEN field IN {DIMENSIONS} THEN 'ok'
             WHEN n IS NULL THEN 'unreadable'
             WHEN n < 0 OR (field = 'year' AND n NOT BETWEEN 2015 AND 2030) THEN 'out_of_range'
             ELSE 'ok' END AS verdict
    FROM cells
)"""

REJECTED_REPORTS = f"""
WITH {_VALIDATION_CTE}
SELECT report_id, field, verdict AS rule FROM verdicts WHERE verdict <> 'ok'
UNION SELECT report_id, 'incident_id', 'missing' FROM incident_reports WHERE incident_id IS NULL
"""

REPORT_QUALITY_AUDIT = f"""
WITH {_VALIDATION_CTE}
SELECT report_day, field,
    count(*) FILTER (verdict = 'missing') AS missing_count,
    count(*) FILTER (verdict = 'unreadable') AS unreadable_count,
    count(*) FILTER (verdict = 'out_of_range') AS out_of_range_count,
    count(*) FILTER (verdict = 'ok') AS ok_count,
    count(*) FILTER (raw <> text) AS padded_count
FROM verdicts GROUP BY report_day, field
"""

UPSERT_INCIDENTS = f"WITH {_MERGED_CTE} SELECT * FROM merged"

STREAM_INCIDENT_UPSERT = f"WITH {_MERGED_CTE} SELECT * EXCLUDE (action) FROM changes"

REFRESH_DASHBOARD_TOTALS = f"""
WITH {_MERGED_CTE},
removed AS (
    SELECT year, attack_type, count(*) AS removed_count
    FROM incidents SEMI JOIN changes USING (incident_id) GROUP BY ALL
)
SELECT year, attack_type, count(*) AS incident_count, {TOTAL_LOSS} AS total_financial_loss,
    count(report_id) AS added_count, coalesce(max(removed_count), 0) AS removed_count
FROM merged LEFT JOIN removed USING (year, attack_type)
WHERE year IS NOT NULL AND attack_type IS NOT NULL GROUP BY year, attack_type
"""

FULL_REFRESH = f"""
WITH {_MERGED_CTE}, {DECODED_REQUESTS},
impacts AS (
    SELECT financial_loss_million, affected_users FROM merged
    WHERE {is_finite_non_negative("financial_loss_million")} AND affected_users >= 0
)
SELECT 'incidents' AS dataset, count(*) AS row_count FROM merged
UNION ALL SELECT 'quarantined_reports', count(*) FROM typed ANTI JOIN acceptable USING (report_id)
UNION ALL SELECT 'clustered_incidents', count(*) FROM impacts
UNION ALL SELECT 'cluster_profiles', least(4, count(*)) FROM (SELECT DISTINCT * FROM impacts)
UNION ALL SELECT 'model_metadata', 1
UNION ALL SELECT 'yearly_loss', count(DISTINCT year) FROM merged
UNION ALL SELECT 'attack_distribution', count(DISTINCT attack_type) FROM merged
UNION ALL SELECT 'predictions', count(*) FROM scorable
UNION ALL SELECT 'unscored_requests', count(*) FROM outcomes WHERE status <> 'scored'
"""
