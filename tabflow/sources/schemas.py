"""Explicit schemas of the film workload's tables.

Reading with a declared schema keeps types stable (money as 64-bit
integers, scores as doubles) and lets the scan prune columns and push
filters down instead of inferring types from the data.
"""

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FILM_CATALOG = _schema(
    ("film_id", LongType()), ("title", StringType()), ("original_language", StringType()),
    ("status", StringType()), ("budget", LongType()), ("revenue", LongType()),
    ("runtime", DoubleType()), ("vote_average", DoubleType()), ("vote_count", DoubleType()),
    ("release_date", StringType()), ("genres", StringType()), ("overview", StringType()),
)

FILM_SAMPLE = _schema(
    ("sample_id", LongType()), ("title", StringType()), ("genre", StringType()),
    ("director", StringType()), ("budget", LongType()), ("revenue", LongType()),
    ("rating", DoubleType()), ("votes", DoubleType()), ("runtime", LongType()),
    ("year", LongType()), ("status", StringType()),
)

SCORE_REQUESTS = _schema(
    ("request_id", LongType()), ("caller_id", LongType()), ("channel", StringType()),
    ("received_at", TimestampType()), ("ingested_at", TimestampType()),
    ("content_type", StringType()), ("body", StringType()),
)

MODEL_PREDICTIONS = _schema(
    ("run_id", LongType()), ("model_name", StringType()), ("film_id", LongType()),
    ("label", IntegerType()), ("prediction", IntegerType()),
    ("probability", ArrayType(DoubleType())), ("scored_at", TimestampType()),
)

GENRE_VOCABULARY = _schema(("genre", StringType()), ("feature_slot", IntegerType()))

TABLES: dict[str, StructType] = {
    "film_catalog": FILM_CATALOG,
    "film_sample": FILM_SAMPLE,
    "score_requests": SCORE_REQUESTS,
    "model_predictions": MODEL_PREDICTIONS,
    "genre_vocabulary": GENRE_VOCABULARY,
}
