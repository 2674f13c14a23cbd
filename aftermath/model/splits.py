"""Train/test splits and folds by incident id hash, so no assignment depends on other rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TRAIN = "train"
TEST = "test"


def seeded_id_hash(salt: str, seed: int = SEED) -> Column:
    """Return a deterministic hash of `incident_id`. Different salts give independent hashes."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), "incident_id")


def with_split(
    incidents: DataFrame, training_percent: int = 80, seed: int = SEED
) -> DataFrame:
    """Add a `split` column containing 'train' or 'test'."""
    is_training = F.pmod(seeded_id_hash("split", seed), 100) < training_percent
    return incidents.withColumn("split", F.when(is_training, TRAIN).otherwise(TEST))


def filter_by_split(incidents: DataFrame, split: str) -> DataFrame:
    """Return the train or test incidents under the default split."""
    return with_split(incidents).filter(F.col("split") == split).drop("split")


def with_fold(incidents: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a `fold` column with values from 1 to `num_folds`."""
    return incidents.withColumn(
        "fold", (F.pmod(seeded_id_hash("fold", seed), num_folds) + 1).cast("int")
    )
