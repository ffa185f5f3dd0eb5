"""Scoring request log: parsing, validation and request-level reports.

The log is the largest table.  Every report here is one pass over it: the
body is parsed once per row, the rules are expressions over the parse, and
the aggregates (per day, per caller, per field) combine map-side before
their shuffle, so one caller sending a large share of all requests does not
concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.requests import (
    FIELDS, NUMERIC_FIELDS, bind, first_error, form_errors, with_checked_fields, with_parsed_body,
)
from tabflow.operators.encode import indicator
from tabflow.operators.scale import FROZEN_STATS, drift_rows, zscore
from tabflow.sources.schemas import GENRE_VOCABULARY, SCORE_REQUESTS
from tabflow.sources.tables import read_table

# Order of the numeric features in the model's feature vector.
FEATURE_NUMERIC_ORDER = ["runtime", "rating", "votes", "year"]


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests", SCORE_REQUESTS)


def genre_slots(spark: SparkSession, data_dir: str) -> list[str]:
    """The accepted genres in feature-slot order: one name for each genre indicator of the model."""
    vocab = read_table(spark, data_dir, "genre_vocabulary", GENRE_VOCABULARY)
    return [r["genre"] for r in vocab.orderBy("feature_slot").collect()]


def with_parse(requests: DataFrame) -> DataFrame:
    return with_parsed_body(requests, "content_type", "body")


def validate(requests: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Request columns plus valid, error_kind, error_field and the parsed values."""
    checked = bind(with_checked_fields(with_parse(requests)), _e=first_error(vocabulary))
    valid = F.col("_e").isNull()
    return checked.select(
        *requests.columns, valid.alias("valid"),
        F.col("_e.error_kind").alias("error_kind"), F.col("_e.error_field").alias("error_field"),
        *[F.when(valid, F.col(f"_{f}")).alias(f) for f in NUMERIC_FIELDS],
        F.when(valid, F.col("_genre")).alias("genre"))


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(load_requests(spark, data_dir), genre_slots(spark, data_dir))


def frozen_zscores(df: DataFrame) -> list:
    return [zscore(f, *FROZEN_STATS[f]).alias(f"{f}_z") for f in ("rating", "votes", "runtime", "year")]


def feature_array(df: DataFrame, slots: list[str]) -> DataFrame:
    """request_id and the 23 features: runtime, rating, votes, year z-scores, then genre slots."""
    z = [zscore(f, *FROZEN_STATS[f]) for f in FEATURE_NUMERIC_ORDER]
    ind = [indicator("genre", g).cast("double") for g in slots]
    return df.select("request_id", F.array(*z, *ind).alias("features"))


# ---------------------------------------------------------------- queries


def parse_request_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each body's five scoring fields as text, with parse status and absent keys."""
    df = with_parse(load_requests(spark, data_dir))
    ok = F.col("_p.status") == "ok"
    return df.select("request_id", F.col("_p.status").alias("status"),
                     *[F.when(ok, F.col(f"_p.{f}")).alias(f) for f in FIELDS],
                     F.when(ok, F.col("_p.absent")).alias("absent"))


def validate_first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request validated as the scoring service does: first error only."""
    return validated(spark, data_dir).select(
        "request_id", "valid", "error_kind", "error_field", *NUMERIC_FIELDS, "genre")


def validate_all_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser-form requests with every field error collected."""
    df = load_requests(spark, data_dir).where(F.col("channel") == "form")
    df = with_parsed_body(df, F.lit("application/json"), "body")
    errors = form_errors(F.col("_p"))
    return df.select("request_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def scale_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests' numeric fields standardized with the frozen training constants."""
    v = validated(spark, data_dir).where("valid")
    return v.select("request_id", *frozen_zscores(v))


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests' 23 model features in training order."""
    slots = genre_slots(spark, data_dir)
    v = validate(load_requests(spark, data_dir), slots).where("valid")
    return feature_array(v, slots)


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(~F.col("valid")).select(
        "request_id", "caller_id", "received_at", "error_kind", "error_field", "body")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that fail validation, with reason and original body."""
    return rejected(validated(spark, data_dir))


def run_rejected_requests(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    """Write the rejected requests, with reason and original body, to a quarantine table."""
    rejected_requests(spark, data_dir).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of rejected requests by reason, by the date they were received (UTC)."""
    v = validated(spark, data_dir).where(~F.col("valid"))
    return v.groupBy(received_date().alias("received_date"), "error_kind").agg(F.count("*").alias("requests"))


def caller_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, rejections and rejected share per calling integration."""
    v = validated(spark, data_dir)
    out = v.groupBy("caller_id").agg(F.count("*").alias("requests"), F.count_if(~F.col("valid")).alias("rejected"))
    return out.select("caller_id", "requests", F.col("rejected").cast("long").alias("rejected"),
                      F.round(F.col("rejected") / F.col("requests"), 4).alias("rejected_share"))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests' numeric fields against the frozen training statistics."""
    v = validated(spark, data_dir).where("valid")
    return drift_rows(v, ["rating", "votes", "runtime", "year"], with_count=True)


def caller_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calling integration and accepted genre: valid requests and their share of
    the caller's valid requests.

    One pass counts per (caller, genre), combining map-side so a hot caller does
    not land in one task; the caller totals come from a window over that small
    count table, partitioned by caller.
    """
    v = validated(spark, data_dir).where("valid")
    counts = v.groupBy("caller_id", "genre").agg(F.count("*").alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("caller_id"))
    return counts.select("caller_id", "genre", "requests", F.round(F.col("requests") / total, 4).alias("share"))


LATE_AFTER_SECONDS = 3600


def received_date(column: str = "received_at"):
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(column), F.current_timezone()))


def request_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC received date: requests, those ingested more than an hour after they were
    received, their share, and the longest delay in hours.

    This is how late rows reach the log, which decides whether a watermark on
    the hourly stream could ever drop rows.
    """
    df = load_requests(spark, data_dir)
    delay = (F.unix_micros("ingested_at") - F.unix_micros("received_at")) / 1e6
    out = df.groupBy(received_date().alias("received_date")).agg(
        F.count("*").alias("requests"), F.count_if(delay > LATE_AFTER_SECONDS).alias("late"),
        F.max(delay).alias("max_delay"))
    return out.select("received_date", "requests", F.col("late").cast("long").alias("late"),
                      F.round(F.col("late") / F.col("requests"), 4).alias("late_share"),
                      F.round(F.col("max_delay") / 3600.0, 2).alias("max_delay_hours"))


REQUEST_LATENESS_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(received_at) > 3600000000) AS BIGINT) AS late,
       round(COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(received_at) > 3600000000) / COUNT(*), 4),
       round(MAX(epoch_us(ingested_at) - epoch_us(received_at)) / 1e6 / 3600.0, 2)
FROM score_requests GROUP BY 1
"""
