"""Feature engineering for the model's ten inputs, shared by training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.functions.numbers import is_valid_amount, is_finite
from aftermath.functions.text import strip
from aftermath.operators.dashboard import unpivot_dimensions
from aftermath.operators.validation import error_list, has_errors, is_valid_request
from aftermath.plans.staging import materialize
from aftermath.schemas import DIMENSIONS, FEATURES, FIRST_YEAR, HOURS, LOSS, USERS, YEAR

STATUS_SCORED = "scored"
STATUS_REJECTED = "rejected"
STATUS_FAILED = "failed"

# Features that can be infinite for a valid but very large loss. The others are always finite.
_UNBOUNDED_FEATURES = ("log_financial_loss", "loss_per_user_usd")

# A value is common if it occurs in at least 1 in N rows, so a dimension has at most N of them.
_MAX_COMMON_VALUES = 10_000


def with_features(requests: DataFrame) -> DataFrame:
    """Trim the six dimension columns in place and add the four numeric features."""
    users = F.col(USERS)
    return requests.withColumns(
        {
            **{name: strip(name) for name in DIMENSIONS},
            "years_since_2015": F.try_subtract(YEAR, F.lit(FIRST_YEAR)),
            "log_financial_loss": F.log1p(LOSS),
            "log_affected_users": F.log1p(users),
            "loss_per_user_usd": F.when(
                users > 0, F.col(LOSS) * 1_000_000 / users
            ).otherwise(0.0),
        }
    )


def has_finite_features() -> Column:
    return is_finite(F.greatest(*_UNBOUNDED_FEATURES))


def build_features(requests: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return `passthrough_columns` and the features for typed rows that pass request validation."""
    return with_features(requests.filter(is_valid_request())).select(
        *passthrough_columns, *FEATURES
    )


def build_scorable_features(
    requests: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Apply `build_features` and drop rows with non-finite features, which cannot be scored."""
    return build_features(requests, *passthrough_columns).filter(has_finite_features())


def select_usable_incidents(incidents: DataFrame) -> DataFrame:
    """Return the ID, resolution hours and features of incidents that are usable for training."""
    return build_scorable_features(
        incidents.filter(is_valid_amount(HOURS)), "incident_id", HOURS
    )


def get_known_dimension_values(features: DataFrame) -> DataFrame:
    """Return each distinct `dimension` and `value` pair with an `is_common` flag."""
    value_counts = materialize(
        unpivot_dimensions(features).groupBy("dimension", "value").count()
    )
    row_count = value_counts.agg(F.sum("count") / len(DIMENSIONS)).scalar()
    return value_counts.select(
        "dimension", "value", is_common(F.col("count"), row_count)
    )


def is_common(value_count: Column, row_count: Column | int) -> Column:
    """Flag frequent values, a bounded set that covers nearly all rows at any vocabulary size."""
    return (value_count * _MAX_COMMON_VALUES >= row_count).alias("is_common")


def with_features_and_status(validated_requests: DataFrame) -> DataFrame:
    """Add the features and a `status` to requests that already have an `errors` column.

    A request is rejected if it has validation errors, failed if it is valid but has a non-finite
    feature (which is recorded in `errors`), and scorable otherwise.
    """
    status = (
        F.when(has_errors(), STATUS_REJECTED)
        .when(has_finite_features(), STATUS_SCORED)
        .otherwise(STATUS_FAILED)
    )
    overflow_errors = {
        name: F.when(~is_finite(name), "not_finite") for name in _UNBOUNDED_FEATURES
    }
    errors = F.when(
        F.col("status") == STATUS_FAILED, error_list(overflow_errors)
    ).otherwise(F.col("errors"))
    return (
        with_features(validated_requests)
        .withColumn("status", status)
        .withColumn("errors", errors)
    )


def is_scorable() -> Column:
    return F.col("status") == STATUS_SCORED
