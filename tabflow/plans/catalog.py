"""Catalog path: raw film catalog export to a scaled, encoded training table.

Stages, in order (the order changes results and is kept):

1. check that the seven required columns exist, keep them, rename
   ``vote_average`` to ``rating`` and ``vote_count`` to ``votes``;
2. keep rows with ``budget > 0`` and ``revenue > 0``;
3. fill missing runtime, rating and votes with exact medians of those rows;
4. main genre from the genre list; drop ``Unknown``;
5. drop rows without a release date, then rows without a valid year;
6. return ratio and class code (0 Average, 1 Flop, 2 Hit);
7. drop IQR outliers in roi, budget or revenue, fences fitted on stage 5;
8. standardize the numeric columns on the remaining rows and one-hot
   encode the genre over the remaining genre values.

Fitting (medians, quartiles, moments, vocabulary) runs as aggregates over a
cached stage; only these statistics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.functions.dates import release_year
from tabflow.functions.genres import UNKNOWN_GENRE, first_genre
from tabflow.functions.labels import roi, roi_class, roi_code
from tabflow.operators.encode import one_hot_map, vocabulary
from tabflow.operators.impute import fill_missing, fit_approx_medians, fit_medians
from tabflow.operators.outliers import Fence, any_outlier, drop_outliers, fit_approx_fences, fit_fences
from tabflow.operators.scale import drift_rows, fit_moments, standardize
from tabflow.session import fresh_path
from tabflow.sources.files import features_then_label, read_csv, write_csv
from tabflow.sources.schemas import FILM_CATALOG
from tabflow.sources.tables import MissingColumnsError, read_table, stored_schema, table_path

# Columns the catalog path needs, in output order, and their output names.
REQUIRED_COLUMNS = ["budget", "revenue", "runtime", "vote_average", "vote_count", "release_date", "genres"]
RENAMED = {"vote_average": "rating", "vote_count": "votes"}
IMPUTED = ["runtime", "rating", "votes"]
FENCED = ["roi", "budget", "revenue"]
SCALED = ["budget", "revenue", "runtime", "rating", "votes", "year", "roi"]
MODEL_NUMERIC = ["runtime", "rating", "votes", "year"]
MIN_ROWS = 1000

FUNNEL_STEPS = ["loaded", "positive_money", "known_genre", "has_release_date", "has_year", "without_outliers"]


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_catalog", FILM_CATALOG)


# ---------------------------------------------------------------- checks


def required_columns_report(spark: SparkSession, columns: list[str]) -> DataFrame:
    """position, required_column, present, output_name for the seven required columns."""
    present = set(columns)
    rows = [(i + 1, c, c in present, RENAMED.get(c, c)) for i, c in enumerate(REQUIRED_COLUMNS)]
    return spark.createDataFrame(
        rows, "position int, required_column string, present boolean, output_name string")


def check_required(columns: list[str], table: str = "film_catalog") -> None:
    missing = [c for c in REQUIRED_COLUMNS if c not in set(columns)]
    if missing:
        raise MissingColumnsError(table, missing)


def select_required(raw: DataFrame, key: str | None = "film_id") -> DataFrame:
    check_required(raw.columns)
    keep = ([key] if key and key in raw.columns else []) + REQUIRED_COLUMNS
    return raw.select(*keep).withColumnsRenamed(RENAMED)


ROW_KEY = "row_key"


# ---------------------------------------------------------------- stages


def positive_money(df: DataFrame) -> DataFrame:
    return df.where((F.col("budget") > 0) & (F.col("revenue") > 0))


def derived_stage(selected: DataFrame, fills: dict | None = None) -> DataFrame:
    """Stage 2 rows with main genre, release year, ratio and class code, persisted.

    Parsing the genre list and the date is the costly part of cleaning.  The
    derived columns are computed once, in a persisted stage; filters on them
    run above the cached data, so the optimizer cannot push them back below
    the projection and evaluate the parsers again.
    """
    df = positive_money(selected)
    if fills is not None:
        df = fill_missing(df, fills)
    df = df.withColumns({"genre": first_genre("genres"), "year": release_year("release_date"),
                         "dated": F.col("release_date").isNotNull(), "roi": roi("budget", "revenue")})
    # The parsed texts are not needed again; only the derived values are kept.
    df = df.drop("genres", "release_date").withColumn("label", roi_code("roi"))
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def known_genre():
    return F.col("genre") != F.lit(UNKNOWN_GENRE)


def has_date():
    return F.col("dated")


def has_year():
    return F.col("year").isNotNull()


def cleaned_stage(selected: DataFrame, fills: dict | None = None) -> DataFrame:
    """Stages 2 to 6: money filter, optional fills, genre, date and year, ratio and class."""
    return derived_stage(selected, fills).where(known_genre() & has_date() & has_year())


@dataclass
class PreparedCatalog:
    """The prepared table and the statistics fitted on the way."""

    frame: DataFrame
    medians: dict[str, float | None]
    fences: dict[str, Fence | None]
    moments: dict[str, tuple[float | None, float | None]]
    genres: list[str]
    cleaned: DataFrame = field(repr=False, default=None)
    unscaled: DataFrame = field(repr=False, default=None)
    full: DataFrame = field(repr=False, default=None)


def prepare(raw: DataFrame, approximate: bool = False, scale: bool = True) -> PreparedCatalog:
    """Run the catalog path on a raw catalog DataFrame.

    With ``approximate``, medians and fences each take one pass and have a bounded rank error.
    """
    selected = select_required(raw)
    medians = (fit_approx_medians if approximate else fit_medians)(positive_money(selected), IMPUTED)
    cleaned = cleaned_stage(selected, medians)
    fences = (fit_approx_fences if approximate else fit_fences)(cleaned, FENCED)
    kept = drop_outliers(cleaned, fences)
    genres = vocabulary(kept, "genre")
    moments = fit_moments(kept, SCALED) if scale else {}
    out = kept.withColumn("genre_onehot", one_hot_map("genre", genres))
    for c in ("budget", "revenue", "runtime", "rating", "votes", "year", "roi"):
        out = out.withColumn(c, F.col(c).cast("double"))
    # Identifies a row by its values before scaling, whose last digits vary with the partitioning.
    out = out.withColumn(ROW_KEY, F.xxhash64("film_id", *SCALED, "genre", "label"))
    unscaled = out.drop(ROW_KEY)
    if scale:
        out = standardize(out, moments)
    full = out.select("film_id", *SCALED, "genre", "genre_onehot", "label", ROW_KEY)
    frame = full.drop("genre", ROW_KEY)
    return PreparedCatalog(frame, medians, fences, moments, genres, cleaned, unscaled, full)


def prepare_catalog_frame(spark: SparkSession, data_dir: str, **kw) -> PreparedCatalog:
    return prepare(load_catalog(spark, data_dir), **kw)


def catalog_reports(prep: PreparedCatalog, selected: DataFrame) -> dict[str, DataFrame]:
    """Funnel, class counts and outlier counts of a prepared catalog."""
    return {
        "funnel": filter_funnel(selected, derived_stage(selected, prep.medians), prep.fences),
        "classes": prep.frame.groupBy("label").count().orderBy("label"),
        "outliers": outlier_counts(prep.cleaned, prep.fences),
    }


def outlier_counts(cleaned: DataFrame, fences: dict[str, Fence | None]) -> DataFrame:
    from tabflow.operators.outliers import iqr_report
    return iqr_report(cleaned, fences).select("column_name", "outliers")


def write_prepared(prep: PreparedCatalog, path: str) -> None:
    """Write features then label as headed CSV, overwriting; warn below MIN_ROWS."""
    import warnings

    frame = features_then_label(prep.frame, "label", key="film_id")
    rows = frame.count()
    if rows < MIN_ROWS:
        warnings.warn(f"prepared catalog has {rows} rows, fewer than {MIN_ROWS}", stacklevel=2)
    write_csv(frame, path)


def run_prepare_catalog(spark: SparkSession, data_dir: str, output_path: str) -> dict[str, DataFrame]:
    """The catalog path as a job.

    Fails naming every absent required column; returns the stage funnel, the
    class counts and the outlier count per fenced column; writes the prepared
    table (features, then label) as headed CSV, overwriting, with a warning
    below MIN_ROWS rows.
    """
    raw = load_catalog(spark, data_dir)
    prep = prepare(raw)
    reports = catalog_reports(prep, select_required(raw))
    write_prepared(prep, output_path)
    return reports


# ---------------------------------------------------------------- queries


def filter_funnel(selected: DataFrame, derived: DataFrame, fences: dict[str, Fence | None]) -> DataFrame:
    """Rows left after each stage: the selected catalog's count, then one
    aggregate over the derived stage-2 rows."""
    m3 = known_genre()
    m4 = m3 & has_date()
    m5 = m4 & has_year()
    m6 = m5 & ~any_outlier(fences)
    loaded = selected.count()
    counts = derived.agg(F.lit(loaded).alias("c1"), F.count("*").alias("c2"), F.count_if(m3).alias("c3"),
                         F.count_if(m4).alias("c4"), F.count_if(m5).alias("c5"), F.count_if(m6).alias("c6"))
    rows = F.array(*[F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                              F.col(f"c{i + 1}").cast("long").alias("rows"))
                     for i, name in enumerate(FUNNEL_STEPS)])
    return counts.select(F.inline(rows))


def catalog_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning stage of the catalog path."""
    selected = select_required(load_catalog(spark, data_dir))
    derived = derived_stage(selected)
    fences = fit_fences(derived.where(known_genre() & has_date() & has_year()), FENCED)
    return filter_funnel(selected, derived, fences)


def genre_class_counts(cleaned: DataFrame, fences: dict[str, Fence | None]) -> DataFrame:
    kept = drop_outliers(cleaned, fences)
    return kept.groupBy("genre", roi_class("roi").alias("class")).agg(F.count("*").alias("rows"))


def genre_class_counts_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, Averages and Flops per main genre after cleaning and outlier removal."""
    selected = select_required(load_catalog(spark, data_dir).select("film_id", *REQUIRED_COLUMNS))
    cleaned = cleaned_stage(selected.select("film_id", "budget", "revenue", "release_date", "genres"))
    return genre_class_counts(cleaned, fit_fences(cleaned, FENCED))


def prepare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared training table: scaled numerics, genre indicators, class code."""
    return prepare_catalog_frame(spark, data_dir).frame


def min_rows_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the prepared catalog keeps at least 1,000 rows."""
    prep = prepare_catalog_frame(spark, data_dir, scale=False)
    return prep.frame.agg(F.count("*").alias("rows")).select(
        "rows", (F.col("rows") >= MIN_ROWS).alias("enough"))


def select_required_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which required catalog columns are present, and their output names."""
    columns = [f.name for f in stored_schema(spark, table_path(data_dir, "film_catalog")).fields]
    return required_columns_report(spark, columns)


def first_genre_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main genre of every catalog row."""
    return load_catalog(spark, data_dir).select("film_id", first_genre("genres").alias("genre"))


def release_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of every catalog row, null for an invalid date."""
    return load_catalog(spark, data_dir).select(
        "film_id", "release_date", release_year("release_date").alias("year"))


def genre_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main genres the scoring vocabulary does not accept, with count and share.

    One pass parses the genre lists and counts rows per main genre (Unknown
    included, so no filter is pushed below the parser); the small per-genre
    table is cached and gives both the known total and the drifting genres.
    """
    counts = (load_catalog(spark, data_dir).groupBy(first_genre("genres").alias("genre"))
              .agg(F.count("*").alias("rows")).persist(StorageLevel.MEMORY_AND_DISK))
    known = counts.where(F.col("genre") != F.lit(UNKNOWN_GENRE))
    total = known.agg(F.sum("rows")).first()[0] or 0
    share = F.round(F.col("rows") / F.lit(total), 4) if total else F.lit(None).cast("double")
    vocab = read_table(spark, data_dir, "genre_vocabulary").select("genre")
    return known.join(vocab, on="genre", how="left_anti").select("genre", "rows", share.alias("share"))


def frozen_scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen scoring constants against statistics of the cleaned catalog."""
    prep = prepare_catalog_frame(spark, data_dir, scale=False)
    return drift_rows(prep.unscaled, MODEL_NUMERIC)


def model_features(prep: PreparedCatalog) -> DataFrame:
    """film_id, label and the classifier's feature array (no leakage columns)."""
    feats = [F.col(c) for c in MODEL_NUMERIC]
    feats += [F.col("genre_onehot")[k].cast("double") for k in prep.genres]
    return prep.frame.select("film_id", "label", F.array(*feats).alias("features"))


def model_input_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix the classifiers see, in training feature order."""
    return model_features(prepare_catalog_frame(spark, data_dir))


def approx_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog outlier removal with one-pass approximate medians and quartile fences."""
    return prepare_catalog_frame(spark, data_dir, approximate=True).frame


# DuckDB statements of what the catalog queries return, built on the stage
# views of catalog_stages.sql.
CATALOG_STAGES_SQL = (Path(__file__).with_name("catalog_stages.sql")).read_text()

GENRE_CLASS_COUNTS_SQL = CATALOG_STAGES_SQL + """
SELECT genre, CASE label WHEN 2 THEN 'Hit' WHEN 0 THEN 'Average' ELSE 'Flop' END AS class,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM s6 GROUP BY 1, 2
"""

FILTER_FUNNEL_SQL = CATALOG_STAGES_SQL + """
SELECT * FROM (VALUES
  (1, 'loaded', (SELECT COUNT(*) FROM sel)),
  (2, 'positive_money', (SELECT COUNT(*) FROM s2)),
  (3, 'known_genre', (SELECT COUNT(*) FROM s2 WHERE genre <> 'Unknown')),
  (4, 'has_release_date', (SELECT COUNT(*) FROM s2 WHERE genre <> 'Unknown' AND release_date IS NOT NULL)),
  (5, 'has_year', (SELECT COUNT(*) FROM s5)),
  (6, 'without_outliers', (SELECT COUNT(*) FROM s6))) t(step_no, step, rows)
"""

FIRST_GENRE_SQL = CATALOG_STAGES_SQL + "SELECT film_id, genre FROM sel"

RELEASE_YEAR_SQL = CATALOG_STAGES_SQL + "SELECT film_id, release_date, year FROM yr"

MIN_ROWS_CHECK_SQL = CATALOG_STAGES_SQL + """
SELECT CAST(COUNT(*) AS BIGINT) AS rows, COUNT(*) >= 1000 AS enough FROM s6
"""

GENRE_VOCABULARY_DRIFT_SQL = CATALOG_STAGES_SQL + """
, counts AS (SELECT genre, COUNT(*) AS rows FROM sel WHERE genre <> 'Unknown' GROUP BY genre)
SELECT genre, CAST(rows AS BIGINT) AS rows, round(rows / (SELECT SUM(rows) FROM counts), 4) AS share
FROM counts WHERE genre NOT IN (SELECT genre FROM genre_vocabulary)
"""

FROZEN_SCALER_DRIFT_SQL = CATALOG_STAGES_SQL + """
, st AS (SELECT avg(rating) mr, stddev_pop(rating) sr, avg(votes) mv, stddev_pop(votes) sv,
                avg(runtime) mu, stddev_pop(runtime) su, avg(year) my, stddev_pop(year) sy FROM s6),
f AS (SELECT feature, CAST(fm AS DOUBLE) AS fm, CAST(fs AS DOUBLE) AS fs, k
      FROM (VALUES ('rating', 6.22938, 0.86751, 1), ('votes', 646.32763, 816.921, 2),
                   ('runtime', 109.60243, 19.89296, 3), ('year', 2002.04256, 12.29971, 4)) t(feature, fm, fs, k))
SELECT feature, fm AS frozen_mean, fs AS frozen_sd,
       CASE k WHEN 1 THEN mr WHEN 2 THEN mv WHEN 3 THEN mu ELSE my END AS fitted_mean,
       CASE k WHEN 1 THEN sr WHEN 2 THEN sv WHEN 3 THEN su ELSE sy END AS fitted_sd,
       (CASE k WHEN 1 THEN mr WHEN 2 THEN mv WHEN 3 THEN mu ELSE my END - fm) / fs AS mean_shift,
       CASE k WHEN 1 THEN sr WHEN 2 THEN sv WHEN 3 THEN su ELSE sy END / fs AS sd_ratio
FROM f, st
"""

PREPARE_CATALOG_SQL = CATALOG_STAGES_SQL + """
, st AS (SELECT avg(budget) mb, stddev_pop(budget) sb, avg(revenue) mv, stddev_pop(revenue) sv,
                avg(runtime) mu, stddev_pop(runtime) su, avg(rating) mr, stddev_pop(rating) sr,
                avg(votes) mo, stddev_pop(votes) so, avg(year) my, stddev_pop(year) sy,
                avg(roi) mi, stddev_pop(roi) si, list(DISTINCT genre ORDER BY genre) AS genres FROM s6)
SELECT film_id,
  CASE WHEN sb = 0 THEN 0.0 ELSE (budget - mb) / sb END, CASE WHEN sv = 0 THEN 0.0 ELSE (revenue - mv) / sv END,
  CASE WHEN su = 0 THEN 0.0 ELSE (runtime - mu) / su END, CASE WHEN sr = 0 THEN 0.0 ELSE (rating - mr) / sr END,
  CASE WHEN so = 0 THEN 0.0 ELSE (votes - mo) / so END, CASE WHEN sy = 0 THEN 0.0 ELSE (year - my) / sy END,
  CASE WHEN si = 0 THEN 0.0 ELSE (roi - mi) / si END,
  map_from_entries(list_transform(genres, lambda g: struct_pack(k := g, v := CASE WHEN g = genre THEN 1 ELSE 0 END))),
  label
FROM s6, st
"""


PREPARED_CSV_SCHEMA = ("film_id bigint, budget double, revenue double, runtime double, rating double, votes double, "
                       "year double, roi double, genre_onehot string, label int")


def prepared_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared catalog written as headed CSV (features, then label) and read back.

    The file is the training step's input in the catalog path; the read-back
    uses the declared schema and restores the indicator map from its JSON text.
    """
    prep = prepare_catalog_frame(spark, data_dir)
    path = fresh_path(spark, "prepared-catalog-csv")
    write_prepared(prep, path)
    back = read_csv(spark, path, StructType.fromDDL(PREPARED_CSV_SCHEMA))
    return back.withColumn("genre_onehot", F.from_json("genre_onehot", "map<string,int>"))
