"""Profiling jobs over the film catalog and the small film table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import profile
from tabflow.operators.quantiles import approx_quantiles
from tabflow.sources.schemas import FILM_CATALOG, FILM_SAMPLE
from tabflow.sources.tables import read_table

CATALOG_MEASURES = ["budget", "revenue", "runtime", "vote_average", "vote_count"]
CATALOG_TEXTS = ["title", "original_language", "status", "release_date", "genres", "overview"]


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_catalog", FILM_CATALOG)


def _sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_sample", FILM_SAMPLE)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's row and column counts and each column's position, name and type."""
    return profile.schema_profile(_catalog(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the small film table in sheet order."""
    return profile.preview(_sample(spark, data_dir), "sample_id", 5)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the catalog's measures."""
    return profile.describe_numeric(_catalog(spark, data_dir), CATALOG_MEASURES)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, distinct values and most frequent value of the catalog's texts."""
    return profile.describe_categorical(_catalog(spark, data_dir), CATALOG_TEXTS)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per catalog column, most missing first."""
    return profile.missing_report(_catalog(spark, data_dir))


def missing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall count and share of missing catalog cells."""
    return profile.missing_total(_catalog(spark, data_dir))


def budget_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of budget and revenue over films with known money figures."""
    df = _catalog(spark, data_dir).where((F.col("budget") > 0) & (F.col("revenue") > 0))
    return profile.correlation(df, "budget", "revenue")


def approx_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quartiles of the catalog's measures (rank error n / accuracy)."""
    df = _catalog(spark, data_dir)
    qs = approx_quantiles(df, CATALOG_MEASURES, [0.25, 0.5, 0.75], accuracy)
    rows = [(c, n, *v) for c, (n, v) in qs.items()]
    return spark.createDataFrame(rows, "column_name string, n bigint, q25 double, q50 double, q75 double")


def profile_film_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the small film table: type, missing share and summary statistics."""
    return profile.profile_table(_sample(spark, data_dir))


DESCRIBE_NUMERIC_SQL = """
SELECT column_name, CAST(COUNT(x) AS BIGINT) AS count, round(avg(x), 2) AS mean, round(stddev_samp(x), 2) AS std,
       round(min(x), 2) AS min, round(quantile_cont(x, 0.25), 2) AS q25, round(quantile_cont(x, 0.5), 2) AS q50,
       round(quantile_cont(x, 0.75), 2) AS q75, round(max(x), 2) AS max
FROM (
  SELECT 'budget' AS column_name, CAST(budget AS DOUBLE) AS x FROM film_catalog
  UNION ALL SELECT 'revenue', CAST(revenue AS DOUBLE) FROM film_catalog
  UNION ALL SELECT 'runtime', CASE WHEN NOT isnan(runtime) THEN runtime END FROM film_catalog
  UNION ALL SELECT 'vote_average', CASE WHEN NOT isnan(vote_average) THEN vote_average END FROM film_catalog
  UNION ALL SELECT 'vote_count', CASE WHEN NOT isnan(vote_count) THEN vote_count END FROM film_catalog
) GROUP BY column_name
"""

DESCRIBE_CATEGORICAL_SQL = """
WITH long AS (
  SELECT 'title' AS column_name, title AS value FROM film_catalog
  UNION ALL SELECT 'original_language', original_language FROM film_catalog
  UNION ALL SELECT 'status', status FROM film_catalog
  UNION ALL SELECT 'release_date', release_date FROM film_catalog
  UNION ALL SELECT 'genres', genres FROM film_catalog
  UNION ALL SELECT 'overview', overview FROM film_catalog
), counts AS (
  SELECT column_name, value, COUNT(*) AS cnt FROM long WHERE value IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value COLLATE "C" ASC) AS rn FROM counts
)
SELECT column_name, CAST(SUM(cnt) AS BIGINT) AS count, CAST(COUNT(*) AS BIGINT) AS distinct,
       MAX(CASE WHEN rn = 1 THEN value END) AS top, CAST(MAX(CASE WHEN rn = 1 THEN cnt END) AS BIGINT) AS freq
FROM ranked GROUP BY column_name
"""

MISSING_REPORT_SQL = """
WITH m AS (
  SELECT COUNT(*) AS rows,
    COUNT(*) - COUNT(film_id) AS c1, COUNT(*) - COUNT(title) AS c2, COUNT(*) - COUNT(original_language) AS c3,
    COUNT(*) - COUNT(status) AS c4, COUNT(*) - COUNT(budget) AS c5, COUNT(*) - COUNT(revenue) AS c6,
    COUNT(*) FILTER (WHERE runtime IS NULL OR isnan(runtime)) AS c7,
    COUNT(*) FILTER (WHERE vote_average IS NULL OR isnan(vote_average)) AS c8,
    COUNT(*) FILTER (WHERE vote_count IS NULL OR isnan(vote_count)) AS c9,
    COUNT(*) - COUNT(release_date) AS c10, COUNT(*) - COUNT(genres) AS c11, COUNT(*) - COUNT(overview) AS c12
  FROM film_catalog
), u AS (
  SELECT rows, unnest([1,2,3,4,5,6,7,8,9,10,11,12]) AS position,
         unnest(['film_id','title','original_language','status','budget','revenue','runtime','vote_average',
                 'vote_count','release_date','genres','overview']) AS column_name,
         unnest([c1,c2,c3,c4,c5,c6,c7,c8,c9,c10,c11,c12]) AS missing
  FROM m
)
SELECT CAST(row_number() OVER (ORDER BY missing DESC, position) AS INT) AS rank, CAST(position AS INT) AS position,
       column_name, CAST(missing AS BIGINT) AS missing,
       CASE WHEN rows > 0 THEN round(100.0 * missing / rows, 2) ELSE 0.0 END AS missing_pct
FROM u
"""

MISSING_TOTAL_SQL = """
SELECT CAST(m AS BIGINT), CAST(t AS BIGINT), CASE WHEN t > 0 THEN round(100.0 * m / t, 2) ELSE 0.0 END
FROM (SELECT (COUNT(*) - COUNT(film_id)) + (COUNT(*) - COUNT(title)) + (COUNT(*) - COUNT(original_language))
           + (COUNT(*) - COUNT(status)) + (COUNT(*) - COUNT(budget)) + (COUNT(*) - COUNT(revenue))
           + COUNT(*) FILTER (WHERE runtime IS NULL OR isnan(runtime))
           + COUNT(*) FILTER (WHERE vote_average IS NULL OR isnan(vote_average))
           + COUNT(*) FILTER (WHERE vote_count IS NULL OR isnan(vote_count))
           + (COUNT(*) - COUNT(release_date)) + (COUNT(*) - COUNT(genres)) + (COUNT(*) - COUNT(overview)) AS m,
             COUNT(*) * 12 AS t
      FROM film_catalog)
"""

CORRELATION_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS pairs,
       CASE WHEN COUNT(*) >= 2 THEN corr(CAST(budget AS DOUBLE), CAST(revenue AS DOUBLE)) END AS pearson
FROM film_catalog WHERE budget > 0 AND revenue > 0
"""

PREVIEW_SQL = "SELECT * FROM film_sample ORDER BY sample_id LIMIT 5"

SCHEMA_PROFILE_SQL = """
SELECT CAST(p.position AS INT) AS position, p.column_name, p.data_type, n.rows, 12 AS columns
FROM (SELECT unnest(range(1, 13)) AS position,
             unnest(['film_id','title','original_language','status','budget','revenue','runtime','vote_average',
                     'vote_count','release_date','genres','overview']) AS column_name,
             unnest(['bigint','string','string','string','bigint','bigint','double','double','double','string',
                     'string','string']) AS data_type) p,
     (SELECT CAST(COUNT(*) AS BIGINT) AS rows FROM film_catalog) n
"""
