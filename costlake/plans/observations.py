"""Jobs over landed release files: grids, XML, observations, prices and rejects.

``build_observations`` is the full job: every landed file (and every member of a
landed ZIP archive) is decoded once, routed by layout, and the XML, price-layout and
generic outputs are unioned, deduplicated, ranked and written. The other functions
expose each step on its own over the landed ``release_files`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import dates, labels
from costlake.functions.text import (DECIMAL_RE, MISSING_TOKENS, base_name, blank_to_null,
                                     number_text, parent_dir, utrim)
from costlake.operators import grids as G
from costlake.operators.ranking import global_rank
from costlake.session import snapshot_path, write_snapshot
from costlake.sources import files as FS
from costlake.sources import sinks

OBS_COLUMNS = ["period", "period_type", "category", "indicator", "value", "unit", "source_file"]

# ---------------------------------------------------------------------------
# Files
# ---------------------------------------------------------------------------


def scan_raw_files(spark: SparkSession, root: str) -> DataFrame:
    return FS.scan_raw_files(spark, root)


def expand_archives(spark: SparkSession, root: str, done: list[str] | None = None) -> DataFrame:
    """Members of every landed ZIP archive; unreadable archives are written to rejects."""
    files = FS.release_files(spark, root).select("file_id", "path", "content")
    done_df = spark.createDataFrame([(p,) for p in (done or [])], "path string") if done else None
    members = FS.expand_archives(files, done_df)
    zips = files.where(F.lower("path").endswith(".zip"))
    bad = FS.file_rejects(zips)
    bad.write.parquet(snapshot_path(spark, "rejects/archives"))
    return members


def release_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that cannot be read as data, with one reason; written to quarantine."""
    files = FS.release_files(spark, root).select("file_id", "path", "content")
    return write_snapshot(FS.file_rejects(files), snapshot_path(spark, "rejects/release_files"))


# ---------------------------------------------------------------------------
# Grids
# ---------------------------------------------------------------------------


def read_csv_grids(spark: SparkSession, root: str) -> DataFrame:
    """Decoded CSV grids; files that fail to decode or parse go to rejects."""
    files = FS.release_files(spark, root).select("file_id", "path", "content")
    csvs = files.where(F.lower("path").endswith(".csv"))
    FS.file_rejects(csvs).write.parquet(snapshot_path(spark, "rejects/csv"))
    return FS.read_grids(files, ("csv",))


def read_excel_grids(spark: SparkSession, root: str) -> DataFrame:
    """First-sheet grids of XLSX workbooks; unreadable and .xls files go to rejects."""
    files = FS.release_files(spark, root).select("file_id", "path", "content")
    books = files.where(F.lower("path").endswith(".xlsx") | F.lower("path").endswith(".xls"))
    FS.file_rejects(books).write.parquet(snapshot_path(spark, "rejects/excel"))
    return FS.read_grids(files, ("xlsx",)).drop("encoding")


def _pruned(spark: SparkSession, root: str) -> DataFrame:
    files = FS.release_files(spark, root).select("file_id", "path", "content")
    return G.prune_empty(FS.read_grids(files))


def prune_empty(spark: SparkSession, root: str) -> DataFrame:
    return _pruned(spark, root).select("file_id", "row_idx", "cells")


def detect_header(spark: SparkSession, root: str) -> DataFrame:
    return G.detect_header(_pruned(spark, root))


def flatten_headers(spark: SparkSession, root: str) -> DataFrame:
    grid = _pruned(spark, root)
    return G.flatten_headers(grid, G.detect_header(grid))


def locate_price_header(spark: SparkSession, root: str) -> DataFrame:
    return G.locate_price_header(_pruned(spark, root))


def extract_title_period(spark: SparkSession, root: str) -> DataFrame:
    grid = _pruned(spark, root)
    return G.extract_title_period(grid, G.locate_price_header(grid))


PRICE_COLUMNS = ["file_id", "row_idx", "period", "period_type", "category", "indicator", "value",
                 "unit", "source_file"]


def price_rows(spark: SparkSession, root: str) -> DataFrame:
    return G.price_observations(_pruned(spark, root))


def extract_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every priced material row of the price-layout releases."""
    return price_rows(spark, root).select(*PRICE_COLUMNS)


def melt_tables(spark: SparkSession, root: str) -> DataFrame:
    """Generic statistics grids (files without price rows) melted into observations."""
    grid = _pruned(spark, root)
    return G.generic_observations(grid, G.price_observations(grid))


def standardize_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every non-NULL grid cell parsed as a number with a status."""
    cells = (_pruned(spark, root)
             .select("file_id", "row_idx", F.posexplode("cells").alias("col_idx", "raw"))
             .where(F.col("raw").isNotNull()))
    t = utrim("raw")
    num = number_text("raw")
    status = (F.when(t == "", "blank").when(t.isin(MISSING_TOKENS), "missing")
              .when(num.rlike(DECIMAL_RE), "ok").otherwise("invalid"))
    return cells.select("file_id", "row_idx", F.col("col_idx").cast("int").alias("col_idx"), "raw",
                        F.when(status == "ok", num.cast("double")).alias("value"),
                        status.alias("status"))


def standardize_periods(spark: SparkSession, root: str) -> DataFrame:
    """Cell 0 of every grid row parsed as a year, quarter or month period."""
    rows = (_pruned(spark, root).select("file_id", "row_idx", F.get("cells", 0).alias("raw"))
            .where(F.col("raw").isNotNull()))
    return dates.with_period(rows, "raw").select("file_id", "row_idx", "raw", "period", "period_type")


def clean_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display and identifier forms of every header label and material name."""
    grid = _pruned(spark, root)
    heads = G.flatten_headers(grid, G.detect_header(grid)).select(F.col("label"))
    mats = G.price_observations(grid).select(F.col("raw_name").alias("label"))
    distinct = heads.union(mats).where(F.col("label").isNotNull()).distinct()
    return distinct.select("label", labels.display_label("label").alias("display"),
                           labels.identifier("label").alias("identifier"))


def classify_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicator category and unit of every distinct column label."""
    grid = _pruned(spark, root)
    heads = G.flatten_headers(grid, G.detect_header(grid)).select("label").distinct()
    return heads.select("label", labels.indicator_category("label").alias("category"),
                        labels.indicator_unit("label").alias("unit"))


# ---------------------------------------------------------------------------
# XML
# ---------------------------------------------------------------------------


def xml_observations(files: DataFrame) -> DataFrame:
    items = FS.read_xml_items(files, "masterdata")
    f = F.col("fields")
    ccyy = utrim(f["CCYY"])
    mm = utrim(f["MM"])
    sv = utrim(f["STAT_VALUE"])
    month = F.when(mm.isNull() | (mm == ""), F.lit("01")).otherwise(F.lpad(mm, 2, "0"))
    return (items.where(ccyy.isNotNull() & (ccyy != "") & sv.rlike(DECIMAL_RE))
            .select("file_id", "path", "pos", parent_dir("path").alias("dir"),
                    f["ITEM_P"].alias("item_p"), blank_to_null(f["STAT_VAR"]).alias("stat_var"),
                    F.concat(ccyy, F.lit("-"), month).alias("period"),
                    F.lit("monthly").alias("period_type"),
                    F.lit("material_wholesale_price").alias("category"),
                    sv.cast("double").alias("value")))


def read_xml_observations(spark: SparkSession, root: str) -> DataFrame:
    """Monthly material-price rows from the item elements of masterdata XML files."""
    files = FS.release_files(spark, root).select("file_id", "path", "content")
    return xml_observations(files).drop("path")


def codelist_entries(files: DataFrame) -> DataFrame:
    """Every entry of every code list, with its place ``ord``."""
    items = FS.read_xml_items(files, "metadata")
    f = F.col("fields")
    code = f["CLASS_CODE"]
    desc = f["CLASS_CODE_DESC_ENG"]
    rx = r"^(.*?)\s*\[([^\]]*)\]\s*$"
    has_unit = desc.rlike(rx)
    rest = F.when(has_unit, F.regexp_extract(desc, rx, 1)).otherwise(desc)
    unit = utrim(F.regexp_extract(desc, rx, 2))
    picked = items.where((f["CLASS_VAR"] == "item_p") & (utrim(code) != "") & (utrim(desc) != ""))
    return picked.select(
        parent_dir("path").alias("dir"), code.alias("code"),
        F.regexp_replace(rest, r"[\s,]+$", "").alias("name"),
        F.when(has_unit & (unit != ""), unit).alias("unit"),
        F.struct("path", "pos").alias("ord"))


def last_entries(entries: DataFrame) -> DataFrame:
    """One name and unit per directory and code: those of the last entry."""
    return (entries.groupBy("dir", "code")
            .agg(F.max_by(F.struct("name", "unit"), "ord").alias("e"))
            .select("dir", "code", F.col("e.name").alias("name"), F.col("e.unit").alias("unit")))


def xml_codelist(files: DataFrame) -> DataFrame:
    return last_entries(codelist_entries(files))


def read_xml_codelist(spark: SparkSession, root: str) -> DataFrame:
    """Code, name and unit per directory from XML metadata files (last duplicate wins)."""
    return xml_codelist(FS.release_files(spark, root).select("file_id", "path", "content"))


def name_by_codelist(obs: DataFrame, codes: DataFrame) -> DataFrame:
    j = obs.join(codes.withColumnRenamed("code", "item_p").withColumnRenamed("unit", "cl_unit"),
                 ["dir", "item_p"], "left")
    var = F.col("stat_var")
    suffix = F.when(var.isNull() | (utrim(var) == "") | (var == "PRICE"), F.lit("")).otherwise(
        F.concat(F.lit(" ("), var, F.lit(")")))
    return j.select("file_id", "pos", "period", "period_type", "category",
                    F.concat(F.coalesce("name", "item_p"), suffix).alias("indicator"),
                    "value", F.col("cl_unit").alias("unit"),
                    base_name("path").alias("source_file"))


def join_codelist(spark: SparkSession, root: str) -> DataFrame:
    """XML observations named by the code list of their own directory."""
    files = FS.release_files(spark, root).select("file_id", "path", "content")
    return name_by_codelist(xml_observations(files), xml_codelist(files))


# ---------------------------------------------------------------------------
# Observations
# ---------------------------------------------------------------------------


def grid_observations(files: DataFrame) -> DataFrame:
    """Union of the price-layout and generic observations of ``files``.

    Every step looks at the grids again, several of them more than once. The pruned grids and the priced rows are
    written once, so that no task decodes, sorts and joins the same files for each of these steps.
    """
    spark = files.sparkSession
    pruned = write_snapshot(G.prune_empty(FS.read_grids(files)), snapshot_path(spark, "grids/pruned"))
    prices = write_snapshot(G.price_observations(pruned), snapshot_path(spark, "grids/prices"))
    generic = G.generic_observations(pruned, prices)
    return prices.select(*OBS_COLUMNS).unionByName(generic.select(*OBS_COLUMNS))


def observations(files: DataFrame) -> DataFrame:
    """Union of the XML, price-layout and generic observations of ``files``."""
    xml = name_by_codelist(xml_observations(files), xml_codelist(files))
    return xml.select(*OBS_COLUMNS).unionByName(grid_observations(files))


def dedupe(obs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct rows over all seven columns (NULL equals NULL); ``keys`` narrows it."""
    return obs.dropDuplicates(keys) if keys else obs.distinct()


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    files = FS.release_files(spark, root).select("file_id", "path", "content")
    return dedupe(observations(files))


def obs_order() -> list:
    """period, category, indicator, then source_file, unit, value (NULLs first)."""
    return [F.col(c).asc_nulls_first() for c in
            ("period", "category", "indicator", "source_file", "unit", "value", "period_type")]


def sort_observations(spark: SparkSession, root: str) -> DataFrame:
    """Ranked observations, written as Parquet and as CSV of the same rows."""
    ranked = global_rank(dedupe_observations(spark, root), obs_order())
    out = ranked.select("rank", *OBS_COLUMNS)
    return sinks.write_parquet_and_csv(out, spark, "observations")


def build_observations(spark: SparkSession, root: str) -> DataFrame:
    """All landed releases (archive members included) into one ranked observation table."""
    files = FS.all_files(spark, root)
    ranked = global_rank(dedupe(observations(files)), obs_order())
    out = ranked.select("rank", *OBS_COLUMNS)
    return sinks.write_parquet_and_csv(out, spark, "observations_all")


# ---------------------------------------------------------------------------
# Prices by month
# ---------------------------------------------------------------------------


def price_series(prices: DataFrame) -> DataFrame:
    """(period, key, value): one value per series and month; the largest
    (source_file, value) wins a clash."""
    key = F.concat(F.col("indicator"), F.lit(" ("), F.coalesce("unit", F.lit("")), F.lit(")"))
    return (prices.select("period", key.alias("key"), "source_file", "value")
            .groupBy("period", "key")
            .agg(F.max(F.struct("source_file", "value")).alias("w"))
            .select("period", "key", F.col("w.value").alias("value")))


def pivot(series: DataFrame) -> DataFrame:
    """One row per month holding every series as a map (bounded by the series count)."""
    return (series.groupBy("period")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value"))))
                 .alias("prices")))


def pivot_prices(spark: SparkSession, root: str) -> DataFrame:
    """Monthly material prices, one row per month, series keyed by '<name> (<unit>)'."""
    return pivot(price_series(price_rows(spark, root)))


def material_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per series and month, the change from the series' previous published month."""
    series = price_series(price_rows(spark, root)).where(F.col("period").rlike(r"^[0-9]{4}-[0-9]{2}$"))
    w = Window.partitionBy("key").orderBy("period")
    prev_p = F.lag("period").over(w)
    prev_v = F.lag("value").over(w)
    out = series.select(F.col("key").alias("series"), "period", "value",
                        prev_p.alias("prev_period"), prev_v.alias("prev_value"))
    pct = F.when(F.col("prev_value").isNotNull() & (F.col("prev_value") != 0),
                 100 * (F.col("value") / F.col("prev_value") - 1))
    return out.withColumn("pct_change", pct)
