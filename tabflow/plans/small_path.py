"""Small-table path: the hand-kept film table to a training table.

Stage one (``preprocess``): fill numeric gaps with exact medians over all
rows, derive the return ratio and its class, drop the text columns, one-hot
encode the genre and code the class by its rank among the classes present.

Stage two (``scale``): drop rows that are IQR outliers in any money, score,
length or ratio column (fences fitted once on the stage-one output), then
standardize the numeric columns over the remaining rows.

The same building blocks also answer single-step questions about the raw
table (ratio classes, fences, encodings, scaling).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.functions.labels import roi, roi_class
from tabflow.functions.numeric import as_double
from tabflow.operators.columns import drop_columns
from tabflow.operators.encode import label_index, one_hot_map, ordinal_encode, vocabulary
from tabflow.operators.impute import fill_missing, fit_approx_medians, fit_medians, impute_report
from tabflow.operators.outliers import drop_outliers, fit_fences, iqr_report, outlier_flag
from tabflow.operators.profile import ranked_counts
from tabflow.operators.scale import fit_moments, scale_check, standardize
from tabflow.session import fresh_path
from tabflow.sources.files import features_then_label, read_csv, write_csv
from tabflow.sources.schemas import FILM_SAMPLE
from tabflow.sources.tables import read_table

NUMERIC = ["budget", "revenue", "rating", "votes", "runtime", "year"]
FENCED = ["budget", "revenue", "rating", "votes", "runtime", "roi"]
SCALED = ["budget", "revenue", "rating", "votes", "runtime", "year", "roi"]
TEXT_DROPPED = ["title", "director", "status"]
ORDINAL = ["title", "director"]


def load_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_sample", FILM_SAMPLE)


def with_roi_class(df: DataFrame) -> DataFrame:
    return df.withColumn("roi", roi("budget", "revenue")).withColumn("class", roi_class("roi"))


# ---------------------------------------------------------------- stage one


@dataclass
class Preprocessed:
    frame: DataFrame
    medians: dict[str, float | None]
    genres: list[str]
    label_map: dict[str, int]


def preprocess(raw: DataFrame) -> Preprocessed:
    medians = fit_medians(raw, NUMERIC)
    genres = vocabulary(raw, "genre")
    filled = with_roi_class(fill_missing(drop_columns(raw, TEXT_DROPPED), medians))
    codes = label_index(filled, "class")
    label = F.element_at(F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))]),
                         F.col("class")).cast("int")
    frame = filled.select("sample_id", *NUMERIC, "roi", one_hot_map("genre", genres).alias("genre_onehot"),
                          label.alias("label"))
    return Preprocessed(frame, medians, genres, codes)


def preprocess_reports(raw: DataFrame, pre: Preprocessed) -> dict[str, DataFrame]:
    spark = raw.sparkSession
    return {
        "imputed": impute_report(raw, pre.medians),
        "classes": pre.frame.groupBy("label").agg(F.count("*").alias("rows")).orderBy("label"),
        "label_map": spark.createDataFrame(sorted(pre.label_map.items(), key=lambda kv: kv[1]),
                                           "class string, label int"),
    }


def preprocess_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one of the small path: imputed numerics, ratio, genre indicators, class code."""
    return preprocess(load_sample(spark, data_dir)).frame


def run_preprocess(spark: SparkSession, data_dir: str, output_path: str) -> dict[str, DataFrame]:
    """Stage one as a job: reports, then the table written features-then-label."""
    raw = load_sample(spark, data_dir)
    pre = preprocess(raw)
    reports = preprocess_reports(raw, pre)
    write_csv(features_then_label(pre.frame, key="sample_id"), output_path)
    return reports


# ---------------------------------------------------------------- stage two


@dataclass
class Scaled:
    frame: DataFrame
    fences: dict
    moments: dict


def scale(pre: DataFrame) -> Scaled:
    pre = pre.persist(StorageLevel.MEMORY_AND_DISK)
    fences = fit_fences(pre, FENCED)
    kept = drop_outliers(pre, fences)
    moments = fit_moments(kept, SCALED)
    frame = standardize(kept, moments).select("sample_id", *SCALED, "genre_onehot", "label")
    return Scaled(frame, fences, moments)


def scale_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two of the small path: outlier rows removed, numerics standardized."""
    return scale(preprocess_sample(spark, data_dir)).frame


def run_scale(spark: SparkSession, data_dir: str, output_path: str) -> dict[str, DataFrame]:
    """Stage two as a job: fence and scaling reports, then the written table."""
    pre = preprocess_sample(spark, data_dir)
    sc = scale(pre)
    reports = {"fences": iqr_report(pre, sc.fences), "scaling": scale_check(sc.frame, SCALED)}
    write_csv(features_then_label(sc.frame, key="sample_id"), output_path)
    return reports


# ---------------------------------------------------------------- single steps


def roi_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratio and its class for each small-table film."""
    return with_roi_class(load_sample(spark, data_dir)).select("sample_id", "roi", "class")


def status_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose editor status differs from the class of their return ratio."""
    df = with_roi_class(load_sample(spark, data_dir))
    return df.where(~F.col("status").eqNullSafe(F.col("class"))).select("sample_id", "status", "class", "roi")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per return-ratio class, largest first."""
    return ranked_counts(with_roi_class(load_sample(spark, data_dir)), "class").select("rank", "class", "rows")


def genre_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (genre, class) pair of the small table."""
    return (with_roi_class(load_sample(spark, data_dir))
            .groupBy("genre", "class").agg(F.count("*").alias("rows")))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns with gaps filled by each column's exact median."""
    raw = load_sample(spark, data_dir)
    return fill_missing(raw, fit_medians(raw, NUMERIC)).select("sample_id", *NUMERIC)


def impute_median_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column with gaps: values filled and the median used."""
    raw = load_sample(spark, data_dir)
    return impute_report(raw, fit_medians(raw, NUMERIC))


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric gaps filled with an approximate median of bounded rank error."""
    raw = load_sample(spark, data_dir)
    return fill_missing(raw, fit_approx_medians(raw, NUMERIC)).select("sample_id", *NUMERIC)


def iqr_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row and numeric column: is the value outside the IQR fences."""
    cols = ["budget", "revenue", "rating", "votes", "runtime"]
    raw = load_sample(spark, data_dir)
    fences = fit_fences(raw, cols)
    return raw.select("sample_id", *[outlier_flag(c, fences[c]).alias(f"{c}_out") for c in cols])


def iqr_fence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and outlier counts per column, rows before and after."""
    df = with_roi_class(load_sample(spark, data_dir))
    return iqr_report(df, fit_fences(df, FENCED))


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small-table rows that are outliers in no money, score, length or ratio column."""
    raw = load_sample(spark, data_dir)
    df = raw.withColumn("roi", roi("budget", "revenue"))
    return drop_outliers(df, fit_fences(df, FENCED)).select(*raw.columns)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre as one indicator per observed genre value."""
    raw = load_sample(spark, data_dir)
    return raw.select("sample_id", one_hot_map("genre", vocabulary(raw, "genre")).alias("genre_onehot"))


def ordinal_encode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and director replaced by their code-point rank codes."""
    raw = load_sample(spark, data_dir).select("sample_id", *ORDINAL)
    return ordinal_encode(raw, ORDINAL).select("sample_id", "title_code", "director_code")


def label_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-to-code map learned from the classes present."""
    codes = label_index(with_roi_class(load_sample(spark, data_dir)), "class")
    return spark.createDataFrame(sorted(codes.items(), key=lambda kv: kv[1]), "class string, label int")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns and ratio standardized to mean 0 and population sd 1."""
    df = load_sample(spark, data_dir).withColumn("roi", roi("budget", "revenue"))
    df = df.withColumns({c: as_double(c) for c in SCALED})
    return standardize(df, fit_moments(df, SCALED)).select("sample_id", *SCALED)


def scale_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each standardized column."""
    return scale_check(standard_scale(spark, data_dir), SCALED)


ROI_LABEL_SQL = """
SELECT sample_id, roi, CASE WHEN roi IS NULL THEN 'Unknown' WHEN roi > 2 THEN 'Hit'
                            WHEN roi >= 1 THEN 'Average' ELSE 'Flop' END AS class
FROM (SELECT sample_id, CASE WHEN budget > 0 AND revenue IS NOT NULL
                             THEN CAST(revenue AS DOUBLE) / budget END AS roi FROM film_sample)
"""

STATUS_LABEL_MISMATCH_SQL = f"""
SELECT s.sample_id, s.status, r.class, r.roi
FROM film_sample s JOIN ({ROI_LABEL_SQL}) r USING (sample_id)
WHERE s.status IS DISTINCT FROM r.class
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, class) AS INT) AS rank, class, CAST(COUNT(*) AS BIGINT) AS rows
FROM ({ROI_LABEL_SQL}) GROUP BY class
"""

GENRE_LABEL_DISTRIBUTION_SQL = f"""
SELECT s.genre, r.class, CAST(COUNT(*) AS BIGINT) AS rows
FROM film_sample s JOIN ({ROI_LABEL_SQL}) r USING (sample_id) GROUP BY 1, 2
"""

IMPUTE_MEDIAN_SQL = """
WITH m AS (SELECT median(CAST(budget AS DOUBLE)) b, median(CAST(revenue AS DOUBLE)) r,
                  median(CASE WHEN NOT isnan(rating) THEN rating END) ra,
                  median(CASE WHEN NOT isnan(votes) THEN votes END) vo,
                  median(CAST(runtime AS DOUBLE)) ru, median(CAST(year AS DOUBLE)) y FROM film_sample)
SELECT sample_id, coalesce(CAST(budget AS DOUBLE), b), coalesce(CAST(revenue AS DOUBLE), r),
       coalesce(CASE WHEN NOT isnan(rating) THEN rating END, ra), coalesce(CASE WHEN NOT isnan(votes) THEN votes END, vo),
       coalesce(CAST(runtime AS DOUBLE), ru), coalesce(CAST(year AS DOUBLE), y)
FROM film_sample, m
"""

STANDARD_SCALE_SQL = """
WITH v AS (
  SELECT sample_id, CAST(budget AS DOUBLE) AS budget, CAST(revenue AS DOUBLE) AS revenue,
         CASE WHEN NOT isnan(rating) THEN rating END AS rating, CASE WHEN NOT isnan(votes) THEN votes END AS votes,
         CAST(runtime AS DOUBLE) AS runtime, CAST(year AS DOUBLE) AS year,
         CASE WHEN budget > 0 AND revenue IS NOT NULL THEN CAST(revenue AS DOUBLE) / budget END AS roi
  FROM film_sample
), s AS (
  SELECT avg(budget) mb, stddev_pop(budget) sb, avg(revenue) mr, stddev_pop(revenue) sr,
         avg(rating) mra, stddev_pop(rating) sra, avg(votes) mv, stddev_pop(votes) sv,
         avg(runtime) mru, stddev_pop(runtime) sru, avg(year) my, stddev_pop(year) sy,
         avg(roi) mo, stddev_pop(roi) so FROM v
)
SELECT sample_id,
  CASE WHEN sb = 0 THEN 0.0 * budget ELSE (budget - mb) / sb END AS budget,
  CASE WHEN sr = 0 THEN 0.0 * revenue ELSE (revenue - mr) / sr END AS revenue,
  CASE WHEN sra = 0 THEN 0.0 * rating ELSE (rating - mra) / sra END AS rating,
  CASE WHEN sv = 0 THEN 0.0 * votes ELSE (votes - mv) / sv END AS votes,
  CASE WHEN sru = 0 THEN 0.0 * runtime ELSE (runtime - mru) / sru END AS runtime,
  CASE WHEN sy = 0 THEN 0.0 * year ELSE (year - my) / sy END AS year,
  CASE WHEN so = 0 THEN 0.0 * roi ELSE (roi - mo) / so END AS roi
FROM v, s
"""

SCALE_CHECK_SQL = f"""
WITH z AS ({STANDARD_SCALE_SQL})
SELECT unnest(['budget', 'revenue', 'rating', 'votes', 'runtime', 'year', 'roi']) AS column_name,
       unnest([round(avg(budget), 4), round(avg(revenue), 4), round(avg(rating), 4), round(avg(votes), 4),
               round(avg(runtime), 4), round(avg(year), 4), round(avg(roi), 4)]) AS mean,
       unnest([round(stddev_samp(budget), 4), round(stddev_samp(revenue), 4), round(stddev_samp(rating), 4),
               round(stddev_samp(votes), 4), round(stddev_samp(runtime), 4), round(stddev_samp(year), 4),
               round(stddev_samp(roi), 4)]) AS std
FROM z
"""

_SAMPLE_VALUES_SQL = """
WITH v AS (
  SELECT sample_id, title, genre, director, budget AS budget_raw, revenue AS revenue_raw, status,
         rating AS rating_raw, votes AS votes_raw, runtime AS runtime_raw, year AS year_raw,
         CAST(budget AS DOUBLE) AS budget, CAST(revenue AS DOUBLE) AS revenue,
         CASE WHEN NOT isnan(rating) THEN rating END AS rating, CASE WHEN NOT isnan(votes) THEN votes END AS votes,
         CAST(runtime AS DOUBLE) AS runtime, CAST(year AS DOUBLE) AS year,
         CASE WHEN budget > 0 AND revenue IS NOT NULL THEN CAST(revenue AS DOUBLE) / budget END AS roi
  FROM film_sample
), q AS (
  SELECT quantile_cont(budget, [0.25, 0.75]) b, quantile_cont(revenue, [0.25, 0.75]) r,
         quantile_cont(rating, [0.25, 0.75]) ra, quantile_cont(votes, [0.25, 0.75]) vo,
         quantile_cont(runtime, [0.25, 0.75]) ru, quantile_cont(roi, [0.25, 0.75]) ro FROM v
), flagged AS (
  SELECT v.*,
    coalesce(budget < b[1] - 1.5 * (b[2] - b[1]) OR budget > b[2] + 1.5 * (b[2] - b[1]), false) AS f_budget,
    coalesce(revenue < r[1] - 1.5 * (r[2] - r[1]) OR revenue > r[2] + 1.5 * (r[2] - r[1]), false) AS f_revenue,
    coalesce(rating < ra[1] - 1.5 * (ra[2] - ra[1]) OR rating > ra[2] + 1.5 * (ra[2] - ra[1]), false) AS f_rating,
    coalesce(votes < vo[1] - 1.5 * (vo[2] - vo[1]) OR votes > vo[2] + 1.5 * (vo[2] - vo[1]), false) AS f_votes,
    coalesce(runtime < ru[1] - 1.5 * (ru[2] - ru[1]) OR runtime > ru[2] + 1.5 * (ru[2] - ru[1]), false) AS f_runtime,
    coalesce(roi < ro[1] - 1.5 * (ro[2] - ro[1]) OR roi > ro[2] + 1.5 * (ro[2] - ro[1]), false) AS f_roi
  FROM v, q
)
"""

IQR_FILTER_SQL = _SAMPLE_VALUES_SQL + """
SELECT sample_id, title, genre, director, budget_raw, revenue_raw, rating_raw, votes_raw, runtime_raw,
       year_raw, status
FROM flagged WHERE NOT (f_budget OR f_revenue OR f_rating OR f_votes OR f_runtime OR f_roi)
"""

IQR_REPORT_SQL = _SAMPLE_VALUES_SQL + """
, n AS (SELECT COUNT(*) AS before,
               COUNT(*) FILTER (WHERE NOT (f_budget OR f_revenue OR f_rating OR f_votes OR f_runtime OR f_roi)) AS after,
               COUNT(*) FILTER (WHERE f_budget) o1, COUNT(*) FILTER (WHERE f_revenue) o2,
               COUNT(*) FILTER (WHERE f_rating) o3, COUNT(*) FILTER (WHERE f_votes) o4,
               COUNT(*) FILTER (WHERE f_runtime) o5, COUNT(*) FILTER (WHERE f_roi) o6 FROM flagged),
u AS (SELECT unnest(['budget', 'revenue', 'rating', 'votes', 'runtime', 'roi']) AS column_name,
             unnest([b, r, ra, vo, ru, ro]) AS qq, unnest([o1, o2, o3, o4, o5, o6]) AS outliers, before, after
      FROM q, n)
SELECT column_name, round(qq[1], 2), round(qq[2], 2), round(qq[2] - qq[1], 2),
       round(qq[1] - 1.5 * (qq[2] - qq[1]), 2), round(qq[2] + 1.5 * (qq[2] - qq[1]), 2),
       CAST(outliers AS BIGINT), CAST(before AS BIGINT), CAST(after AS BIGINT)
FROM u
"""

IMPUTE_REPORT_SQL = """
WITH u AS (
  SELECT unnest(['budget', 'revenue', 'rating', 'votes', 'runtime', 'year']) AS column_name,
         unnest([COUNT(*) - COUNT(budget), COUNT(*) - COUNT(revenue),
                 COUNT(*) FILTER (WHERE rating IS NULL OR isnan(rating)),
                 COUNT(*) FILTER (WHERE votes IS NULL OR isnan(votes)),
                 COUNT(*) - COUNT(runtime), COUNT(*) - COUNT(year)]) AS filled,
         unnest([median(CAST(budget AS DOUBLE)), median(CAST(revenue AS DOUBLE)),
                 median(CASE WHEN NOT isnan(rating) THEN rating END), median(CASE WHEN NOT isnan(votes) THEN votes END),
                 median(CAST(runtime AS DOUBLE)), median(CAST(year AS DOUBLE))]) AS median
  FROM film_sample
)
SELECT column_name, CAST(filled AS BIGINT), round(median, 2) FROM u WHERE filled > 0
"""

ONE_HOT_SQL = """
WITH g AS (SELECT list(DISTINCT genre ORDER BY genre) AS genres FROM film_sample WHERE genre IS NOT NULL)
SELECT sample_id,
       map_from_entries(list_transform(genres, lambda k: struct_pack(k := k, v := CASE WHEN k = genre THEN 1 ELSE 0 END)))
FROM film_sample, g
"""

ORDINAL_ENCODE_SQL = """
SELECT sample_id,
       CAST(dense_rank() OVER (ORDER BY coalesce(title, 'nan') COLLATE "C") - 1 AS INT) AS title_code,
       CAST(dense_rank() OVER (ORDER BY coalesce(director, 'nan') COLLATE "C") - 1 AS INT) AS director_code
FROM film_sample
"""

LABEL_INDEX_SQL = f"""
SELECT class, CAST(row_number() OVER (ORDER BY class COLLATE "C") - 1 AS INT) AS label
FROM (SELECT DISTINCT class FROM ({ROI_LABEL_SQL}))
"""

IQR_FLAG_SQL = """
WITH q AS (
  SELECT quantile_cont(CAST(budget AS DOUBLE), [0.25, 0.75]) b, quantile_cont(CAST(revenue AS DOUBLE), [0.25, 0.75]) r,
         quantile_cont(CASE WHEN NOT isnan(rating) THEN rating END, [0.25, 0.75]) ra,
         quantile_cont(CASE WHEN NOT isnan(votes) THEN votes END, [0.25, 0.75]) vo,
         quantile_cont(CAST(runtime AS DOUBLE), [0.25, 0.75]) ru FROM film_sample
)
SELECT sample_id,
  coalesce(budget < b[1] - 1.5 * (b[2] - b[1]) OR budget > b[2] + 1.5 * (b[2] - b[1]), false),
  coalesce(revenue < r[1] - 1.5 * (r[2] - r[1]) OR revenue > r[2] + 1.5 * (r[2] - r[1]), false),
  coalesce(NOT isnan(rating) AND (rating < ra[1] - 1.5 * (ra[2] - ra[1]) OR rating > ra[2] + 1.5 * (ra[2] - ra[1])), false),
  coalesce(NOT isnan(votes) AND (votes < vo[1] - 1.5 * (vo[2] - vo[1]) OR votes > vo[2] + 1.5 * (vo[2] - vo[1])), false),
  coalesce(runtime < ru[1] - 1.5 * (ru[2] - ru[1]) OR runtime > ru[2] + 1.5 * (ru[2] - ru[1]), false)
FROM film_sample, q
"""

PREPROCESS_SAMPLE_SQL = """
WITH m AS (
  SELECT median(CAST(budget AS DOUBLE)) mb, median(CAST(revenue AS DOUBLE)) mr,
         median(CASE WHEN NOT isnan(rating) THEN rating END) mra, median(CASE WHEN NOT isnan(votes) THEN votes END) mv,
         median(CAST(runtime AS DOUBLE)) mru, median(CAST(year AS DOUBLE)) my FROM film_sample
), f AS (
  SELECT sample_id, genre, coalesce(CAST(budget AS DOUBLE), mb) AS budget, coalesce(CAST(revenue AS DOUBLE), mr) AS revenue,
         coalesce(CASE WHEN NOT isnan(rating) THEN rating END, mra) AS rating,
         coalesce(CASE WHEN NOT isnan(votes) THEN votes END, mv) AS votes,
         coalesce(CAST(runtime AS DOUBLE), mru) AS runtime, coalesce(CAST(year AS DOUBLE), my) AS year
  FROM film_sample, m
), c AS (
  SELECT *, CASE WHEN roi IS NULL THEN 'Unknown' WHEN roi > 2 THEN 'Hit' WHEN roi >= 1 THEN 'Average' ELSE 'Flop' END AS class
  FROM (SELECT *, CASE WHEN budget > 0 AND revenue IS NOT NULL THEN revenue / budget END AS roi FROM f)
), k AS (
  SELECT class, CAST(row_number() OVER (ORDER BY class COLLATE "C") - 1 AS INT) AS label FROM (SELECT DISTINCT class FROM c)
), g AS (SELECT list(DISTINCT genre ORDER BY genre) AS genres FROM film_sample WHERE genre IS NOT NULL)
SELECT sample_id, budget, revenue, rating, votes, runtime, year, roi,
       map_from_entries(list_transform(genres, lambda x: struct_pack(k := x, v := CASE WHEN x = genre THEN 1 ELSE 0 END)))
         AS genre_onehot,
       label
FROM c JOIN k USING (class), g
"""

SCALE_SAMPLE_SQL = f"""
WITH p AS ({PREPROCESS_SAMPLE_SQL}),
q AS (
  SELECT quantile_cont(budget, [0.25, 0.75]) b, quantile_cont(revenue, [0.25, 0.75]) r,
         quantile_cont(rating, [0.25, 0.75]) ra, quantile_cont(votes, [0.25, 0.75]) vo,
         quantile_cont(runtime, [0.25, 0.75]) ru, quantile_cont(roi, [0.25, 0.75]) ro FROM p
), kept AS (
  SELECT p.* FROM p, q WHERE NOT (
    coalesce(budget < b[1] - 1.5 * (b[2] - b[1]) OR budget > b[2] + 1.5 * (b[2] - b[1]), false) OR
    coalesce(revenue < r[1] - 1.5 * (r[2] - r[1]) OR revenue > r[2] + 1.5 * (r[2] - r[1]), false) OR
    coalesce(rating < ra[1] - 1.5 * (ra[2] - ra[1]) OR rating > ra[2] + 1.5 * (ra[2] - ra[1]), false) OR
    coalesce(votes < vo[1] - 1.5 * (vo[2] - vo[1]) OR votes > vo[2] + 1.5 * (vo[2] - vo[1]), false) OR
    coalesce(runtime < ru[1] - 1.5 * (ru[2] - ru[1]) OR runtime > ru[2] + 1.5 * (ru[2] - ru[1]), false) OR
    coalesce(roi < ro[1] - 1.5 * (ro[2] - ro[1]) OR roi > ro[2] + 1.5 * (ro[2] - ro[1]), false))
), s AS (
  SELECT avg(budget) mb, stddev_pop(budget) sb, avg(revenue) mr, stddev_pop(revenue) sr,
         avg(rating) mra, stddev_pop(rating) sra, avg(votes) mv, stddev_pop(votes) sv,
         avg(runtime) mru, stddev_pop(runtime) sru, avg(year) my, stddev_pop(year) sy,
         avg(roi) mo, stddev_pop(roi) so FROM kept
)
SELECT sample_id,
  CASE WHEN sb = 0 THEN 0.0 * budget ELSE (budget - mb) / sb END,
  CASE WHEN sr = 0 THEN 0.0 * revenue ELSE (revenue - mr) / sr END,
  CASE WHEN sra = 0 THEN 0.0 * rating ELSE (rating - mra) / sra END,
  CASE WHEN sv = 0 THEN 0.0 * votes ELSE (votes - mv) / sv END,
  CASE WHEN sru = 0 THEN 0.0 * runtime ELSE (runtime - mru) / sru END,
  CASE WHEN sy = 0 THEN 0.0 * year ELSE (year - my) / sy END,
  CASE WHEN so = 0 THEN 0.0 * roi ELSE (roi - mo) / so END,
  genre_onehot, label
FROM kept, s
"""


SAMPLE_CSV_SCHEMA = ("sample_id bigint, budget double, revenue double, rating double, votes double, runtime double, "
                     "year double, roi double, genre_onehot string, label int")


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    back = read_csv(spark, path, StructType.fromDDL(SAMPLE_CSV_SCHEMA))
    return back.withColumn("genre_onehot", F.from_json("genre_onehot", "map<string,int>"))


def processed_sample_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one's table written as headed CSV (features, then label) and read back."""
    path = fresh_path(spark, "processed-sample-csv")
    run_preprocess(spark, data_dir, path)
    return _read_back(spark, path)


def final_sample_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two's training table written as headed CSV (features, then label) and read back."""
    path = fresh_path(spark, "final-sample-csv")
    run_scale(spark, data_dir, path)
    return _read_back(spark, path)
