"""Fragments for the `*_sql` modules, which state the queries' results in plain DuckDB SQL.

The statements are written for clarity and not for scale. The tests compare the queries with them.
"""

from aftermath.schemas import (
    DIMENSIONS,
    INCIDENT_FIELDS,
    NUMERIC_FEATURES,
    REQUEST_FIELDS,
)

DIMENSION_LIST = ", ".join(DIMENSIONS)
REQUEST_FIELD_LIST = ", ".join(REQUEST_FIELDS)
INCIDENT_FIELD_LIST = ", ".join(INCIDENT_FIELDS)
NUMERIC_FEATURE_LIST = ", ".join(NUMERIC_FEATURES)

_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x1F\x85\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def expand_template(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """The template once per name, with `@` standing for the name."""
    return separator.join(template.replace("@", name) for name in names)


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_double(text: str) -> str:
    return f"IF(regexp_full_match({text}, '{_NUMBER_PATTERN}'), TRY_CAST({text} AS DOUBLE), NULL)"


def parse_finite_double(text: str) -> str:
    return f"(CASE WHEN isfinite({parse_double(text)}) THEN {parse_double(text)} END)"


def parse_integer(text: str, kind: str = "BIGINT") -> str:
    exact = f"TRY_CAST({text} AS DECIMAL(38, 19))"
    is_whole = (
        f"regexp_full_match({text}, '{_NUMBER_PATTERN}') AND {exact} = trunc({exact})"
    )
    return f"(CASE WHEN {is_whole} THEN TRY_CAST({exact} AS {kind}) END)"


def format_two_decimals(number: str) -> str:
    return f"printf('%.2f', {number})"


def to_utc_date(time: str) -> str:
    return f"CAST(make_timestamp(epoch_us({time})) AS DATE)"


def is_finite_non_negative(column: str) -> str:
    return f"(isfinite({column}) AND {column} >= 0)"


def unpivot_dimensions(table: str) -> str:
    return f"(UNPIVOT {table} ON {DIMENSION_LIST} INTO NAME dimension VALUE value)"


TOTAL_LOSS = "coalesce(sum(financial_loss_million) FILTER (NOT isnan(financial_loss_million)), 0)"
MEAN_LOSS = "avg(financial_loss_million) FILTER (NOT isnan(financial_loss_million))"
MEAN_HOURS = "avg(resolution_time_hours) FILTER (NOT isnan(resolution_time_hours))"

IS_VALID_REQUEST = f"""
    {expand_template("length(@) > 0", DIMENSIONS, " AND ")} AND year BETWEEN 2015 AND 2030
    AND financial_loss_million >= 0 AND NOT isnan(financial_loss_million) AND affected_users >= 0
"""

FEATURE_COLUMNS = f"""
    {expand_template(strip_whitespace("@") + " AS @", DIMENSIONS)},
    year - 2015 AS years_since_2015,
    ln(1 + abs(financial_loss_million)) AS log_financial_loss,
    ln(1 + abs(affected_users::DOUBLE)) AS log_affected_users,
    IF(affected_users > 0, financial_loss_million * 1e6 / affected_users, 0) AS loss_per_user_usd
"""

HAS_FINITE_FEATURES = "isfinite(log_financial_loss) AND isfinite(loss_per_user_usd)"

USABLE_INCIDENTS = f"""
usable AS MATERIALIZED (
    FROM (
        SELECT incident_id, resolution_time_hours, {FEATURE_COLUMNS}
        FROM incidents WHERE {IS_VALID_REQUEST} AND {is_finite_non_negative("resolution_time_hours")}
    ) WHERE {HAS_FINITE_FEATURES}
)"""

DECODED_REQUESTS = f"""
requests AS (
    SELECT *, count(*) AS copies,
        coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object
    FROM request_bodies GROUP BY request_id, caller_id, sent_at, body
),
members AS (
    SELECT request_id, m.key, m.type, m.value ->> '$' AS text,
        CASE WHEN m.type = 'BOOLEAN' THEN IF(text = 'true', '1', '0')
             WHEN m.type <> 'VARCHAR' THEN text
             WHEN m.key = 'financial_loss_million' OR text NOT ILIKE '%e%' THEN trim(text, ' ')
        END AS numeral
    FROM requests, json_each(IF(is_object, body, '{{}}')) AS m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY request_id, m.key)
),
decoded AS MATERIALIZED (
    FROM requests LEFT JOIN (
        SELECT request_id, list(key) AS keys,
            {expand_template("max(text) FILTER (key = '@' AND type = 'VARCHAR') AS @", DIMENSIONS)},
            max({parse_integer("numeral", "INT")}) FILTER (key = 'year') AS year,
            max({parse_integer("numeral")}) FILTER (key = 'affected_users') AS affected_users,
            max(IF(type = 'DOUBLE', TRY_CAST(text AS DOUBLE), {parse_double("numeral")}))
                FILTER (key = 'financial_loss_million') AS financial_loss_million
        FROM members GROUP BY request_id
    ) USING (request_id)
),
valid AS MATERIALIZED (
    SELECT request_id, caller_id, sent_at, {FEATURE_COLUMNS} FROM decoded WHERE {IS_VALID_REQUEST}
),
scorable AS (FROM valid WHERE {HAS_FINITE_FEATURES}),
outcomes AS (
    SELECT *, CASE WHEN request_id IN (SELECT request_id FROM scorable) THEN 'scored'
                   WHEN request_id IN (SELECT request_id FROM valid) THEN 'failed'
                   ELSE 'rejected' END AS status
    FROM requests
)"""
