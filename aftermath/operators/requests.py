"""JSON decoding, encoding and form defaults for prediction requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.functions import json_text
from aftermath.functions.binding import let
from aftermath.functions.numbers import is_finite, parse_double, parse_long
from aftermath.operators.validation import violated_rule, error_list
from aftermath.plans.staging import with_columns_evaluated_once
from aftermath.schemas import DIMENSIONS, LOSS, REQUEST_FIELDS, USERS, YEAR

# Default values of the entry form's numeric fields.
FORM_DEFAULTS = {YEAR: 2024, LOSS: 50.0, USERS: 100_000}

_NUMBER_TYPES = {YEAR: "int", USERS: "long", LOSS: "double"}
_NON_FINITE_TOKENS = ("NaN", "Infinity", "-Infinity")

# Matches six leading characters that can only come from JSON strings, followed by three numbers
# that parse the same whether quoted or unquoted.
_FAST_PATH_PATTERN = r"^[A-Z\P{ASCII}]{6} [0-9]{1,9} [0-9]{1,18} [0-9]+(?:\.[0-9]+)?\z"


def decode_requests(requests: DataFrame) -> DataFrame:
    """Parse the JSON `body` column, adding `is_object`, the nine typed fields and `errors`.

    Dimensions accept only JSON strings. Numeric fields are lenient and also accept booleans and
    numeric strings. Any other value sets just that field to null. Supports streaming DataFrames.
    """
    body = F.col("body")
    decoded = F.coalesce(
        let(json_text.parse_untyped_object(body, REQUEST_FIELDS), _decode_fast_path),
        let(json_text.parse_tagged_object(body, REQUEST_FIELDS), _decode_general),
    )
    violations = {
        field: violated_rule(
            field, F.expr(f"IF(is_absent[{index}], 'missing', 'type')")
        )
        for index, field in enumerate(REQUEST_FIELDS)
    }
    errors = F.when(F.col("is_object"), error_list(violations)).otherwise(
        error_list({"body": F.lit("malformed")})
    )
    validated = with_columns_evaluated_once(
        requests.select("*", F.inline(F.array(decoded))), {"errors": errors}
    )
    return validated.select(*requests.columns, "is_object", *REQUEST_FIELDS, "errors")


def encode_requests(entries: DataFrame) -> DataFrame:
    """Replace the nine fields with a JSON `body`, dropping entries with nulls or a non-finite loss.

    Non-ASCII characters are escaped so that no reader can mistake one for a line separator.
    """
    complete = entries.dropna(subset=list(REQUEST_FIELDS)).filter(is_finite(LOSS))
    body = F.to_json(
        F.struct(*REQUEST_FIELDS), {"writeNonAsciiCharacterAsCodePoint": "true"}
    )
    return complete.withColumn("body", body).drop(*REQUEST_FIELDS)


def fill_defaults(entries: DataFrame, incidents: DataFrame) -> DataFrame:
    """Fill null fields with the form's defaults and count them in `filled_count`.

    A dimension defaults to the form's first option, which is its minimum value in `incidents`.
    """
    dimension_defaults = incidents.agg(
        *[F.min(name).alias(name) for name in DIMENSIONS]
    ).first()
    defaults = FORM_DEFAULTS | {
        name: value
        for name, value in dimension_defaults.asDict().items()
        if value is not None
    }
    filled = {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    filled_count = sum(F.isnull(name).cast("int") for name in defaults)
    return entries.withColumns({**filled, "filled_count": filled_count})


def _decode_fast_path(texts: Column) -> Column:
    """Decode a body whose JSON types can be inferred from the value text; otherwise return null.

    Most bodies qualify and skip the cost of type tagging.
    """
    values = {name: texts[name] for name in REQUEST_FIELDS}
    first_chars = [F.left(values[name], F.lit(1)) for name in DIMENSIONS]
    numeric_parts = [
        part for name in _NUMBER_TYPES for part in (F.lit(" "), values[name])
    ]
    values |= {
        name: values[name].try_cast(data_type)
        for name, data_type in _NUMBER_TYPES.items()
    }
    use_fast_path = F.concat(*first_chars, *numeric_parts).rlike(_FAST_PATH_PATTERN)
    return F.when(
        use_fast_path, _decoded_struct(F.lit(True), values, is_absent=F.lit(None))
    )


def _decode_general(parsed: Column) -> Column:
    tagged = {name: json_text.get_field(parsed, name) for name in REQUEST_FIELDS}
    loss_token = json_text.bare_token(tagged[LOSS])
    non_finite_loss = F.when(
        loss_token.isin(*_NON_FINITE_TOKENS), loss_token.try_cast("double")
    )
    values = {
        **{name: json_text.string_value(tagged[name]) for name in DIMENSIONS},
        YEAR: parse_long(_extract_numeric_text(tagged[YEAR])).try_cast("int"),
        LOSS: F.coalesce(
            non_finite_loss,
            parse_double(_extract_numeric_text(tagged[LOSS], quoted_exponent=True)),
        ),
        USERS: parse_long(_extract_numeric_text(tagged[USERS])),
    }
    return _decoded_struct(
        F.isnotnull(parsed), values, F.array(*map(F.isnull, tagged.values()))
    )


def _decoded_struct(
    is_object: Column, values: dict[str, Column], is_absent: Column
) -> Column:
    fields = [values[name].alias(name) for name in REQUEST_FIELDS]
    return F.struct(is_object.alias("is_object"), *fields, is_absent.alias("is_absent"))


def _extract_numeric_text(tagged: Column, quoted_exponent: bool = False) -> Column:
    """Extract numeric text from a JSON value. `quoted_exponent` allows exponents in strings."""
    quoted = F.trim(json_text.string_value(tagged))
    if not quoted_exponent:
        quoted = F.when(~quoted.ilike("%e%"), quoted)
    token = json_text.bare_token(tagged)
    return F.coalesce(
        quoted, F.when(token == "true", "1").when(token == "false", "0"), token
    )
