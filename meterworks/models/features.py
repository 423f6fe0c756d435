"""Feature assembly and train/test splits for the models."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.defaults import SEED, TRAIN_FRACTION
from meterworks.functions.chance import md5_bucket, uniform
from meterworks.operators.readings import filter_complete
from meterworks.schema import FEATURES, POWER


def to_labelled_vectors(readings: DataFrame) -> DataFrame:
    """Convert each complete reading to an array of ten ``features`` and a ``label``."""
    features = F.array(*FEATURES).cast("array<double>")
    return filter_complete(readings).select(
        "reading_id", features.alias("features"), F.col(POWER).alias("label")
    )


def assemble_features(readings: DataFrame) -> DataFrame:
    """Add a Spark ML ``features`` vector column to complete readings."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        readings
    )


def random_split(
    readings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: 'train' with probability ``train_fraction``, otherwise 'test'.

    The split is deterministic for a given seed.
    """
    is_train = uniform("reading_id", "split", seed) < train_fraction
    return readings.withColumn(
        "split_name", F.when(is_train, "train").otherwise("test")
    )


def hash_split(readings: DataFrame, *bucket_counts: int) -> list[DataFrame]:
    """Hash reading IDs into ten buckets and return splits with the given numbers of buckets.

    A reading always falls in the same bucket, so models trained on different days, or outside
    Spark, can be compared on the same held-out rows.
    """
    bucket = md5_bucket("reading_id", 10)
    splits = []
    start = 0
    for num_buckets in bucket_counts:
        splits.append(readings.filter(bucket.isin(*range(start, start + num_buckets))))
        start += num_buckets
    return splits


def holdout_split(readings: DataFrame) -> list[DataFrame]:
    """Split the complete readings into 80% for training and 20% for testing."""
    return hash_split(filter_complete(readings), 8, 2)
