"""Column names and the declared schema of every input table."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

YEAR = "year"
LOSS = "financial_loss_million"
USERS = "affected_users"
HOURS = "resolution_time_hours"
PROFILE_ID = "risk_profile_id"
PROFILE_NAME = "risk_profile_name"

# The six categorical columns that describe an incident.
DIMENSIONS = (
    "country",
    "attack_type",
    "target_industry",
    "attack_source",
    "vulnerability_type",
    "defense_mechanism",
)

# The resolution-time model has ten features: the six dimensions plus these four.
NUMERIC_FEATURES = (
    "years_since_2015",
    "log_financial_loss",
    "log_affected_users",
    "loss_per_user_usd",
)
FEATURES = DIMENSIONS + NUMERIC_FEATURES

# Valid year range for requests and reports (inclusive).
FIRST_YEAR = 2015
LAST_YEAR = 2030

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_REQUEST_TYPES = {
    "country": TEXT,
    YEAR: INT,
    "attack_type": TEXT,
    "target_industry": TEXT,
    LOSS: DOUBLE,
    USERS: LONG,
    "attack_source": TEXT,
    "vulnerability_type": TEXT,
    "defense_mechanism": TEXT,
}
_INCIDENT_TYPES = {**_REQUEST_TYPES, HOURS: DOUBLE}

REQUEST_FIELDS = tuple(_REQUEST_TYPES)
INCIDENT_FIELDS = tuple(_INCIDENT_TYPES)

INCIDENT_RECORDS = build_schema(incident_id=LONG, **_INCIDENT_TYPES)
INCIDENTS = build_schema(incident_id=LONG, **_INCIDENT_TYPES, updated_at=TIMESTAMP)
MERGED_INCIDENTS = build_schema(
    incident_id=LONG,
    **_INCIDENT_TYPES,
    updated_at=TIMESTAMP,
    report_id=LONG,
    action=TEXT
)
CLUSTERED_INCIDENTS = build_schema(
    incident_id=LONG, **_INCIDENT_TYPES, risk_profile_id=LONG, risk_profile_name=TEXT
)
CLUSTER_PROFILES = build_schema(
    risk_profile_id=LONG,
    risk_profile_name=TEXT,
    incident_count=LONG,
    avg_financial_loss_million=DOUBLE,
    avg_affected_users=DOUBLE,
    common_attack_type=TEXT,
)
CSV_LINES = build_schema(file_id=LONG, line_no=LONG, line_text=TEXT)
INCIDENT_REPORTS = build_schema(
    report_id=LONG,
    incident_id=LONG,
    reported_at=TIMESTAMP,
    **dict.fromkeys(_INCIDENT_TYPES, TEXT)
)
REQUEST_BODIES = build_schema(
    request_id=LONG, caller_id=LONG, sent_at=TIMESTAMP, body=TEXT
)
FORM_ENTRIES = build_schema(entry_id=LONG, **_REQUEST_TYPES)
RAW_SCORES = build_schema(
    score_id=LONG,
    incident_id=LONG,
    release_id=LONG,
    scored_at=TIMESTAMP,
    raw_hours=DOUBLE,
)
MODEL_RELEASES = build_schema(release_id=LONG, metadata_text=TEXT, artifact_text=TEXT)
MODEL_METADATA = build_schema(
    rmse=DOUBLE,
    mae=DOUBLE,
    r2=DOUBLE,
    training_rows=LONG,
    testing_rows=LONG,
    serving_model=TEXT,
    n_estimators=INT,
    max_depth=INT,
    feature_selection_percentile=INT,
    source_data=TEXT,
)
