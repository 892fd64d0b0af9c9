"""Table recovery on decoded grids: pruning, header detection, column naming, melting
and the material-price layout.

A grid is ``file_id, path, row_idx int, cells array<string>``, hash-partitioned by
``file_id`` by the decoder. Every step here is a per-file window, aggregate or join
keyed by ``file_id``, so the whole chain runs on that one partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlake.functions import dates, labels
from costlake.functions.text import DECIMAL_RE, MISSING_TOKENS, base_name
from costlake.operators.filters import keep_rows
from costlake.session import work_dir

# ---------------------------------------------------------------------------
# Cell predicates on array elements (lambda bodies)
# ---------------------------------------------------------------------------


def _trim(x: Column) -> Column:
    return F.regexp_replace(x, r"(?U)^\s+|\s+$", "")


def _filled(x: Column) -> Column:
    t = _trim(x)
    return x.isNotNull() & (t != "") & ~t.isin(MISSING_TOKENS)


def _numeric(x: Column) -> Column:
    return _filled(x) & F.regexp_replace(_trim(x), r"(?U)[,\s]", "").rlike(DECIMAL_RE)


def _number_of_trimmed(t: Column) -> Column:
    """``_number`` of text that is already trimmed."""
    digits = F.regexp_replace(t, r"(?U)[,\s]", "")
    ok = t.isNotNull() & (t != "") & ~t.isin(MISSING_TOKENS) & digits.rlike(DECIMAL_RE)
    return F.when(ok, digits.cast("double"))


def _number(x: Column) -> Column:
    return F.when(_numeric(x), F.regexp_replace(_trim(x), r"(?U)[,\s]", "").cast("double"))


# ---------------------------------------------------------------------------
# Pruning and header detection
# ---------------------------------------------------------------------------


def prune_empty(grid: DataFrame) -> DataFrame:
    """Drop all-NULL rows, then all-NULL columns, per file; renumber rows and cells."""
    rows = grid.where(F.exists("cells", lambda x: x.isNotNull()))
    rows = rows.withColumn("row_idx", (F.row_number().over(
        Window.partitionBy("file_id").orderBy("row_idx")) - 1).cast("int"))
    kept = (rows.select("file_id", F.posexplode("cells").alias("pos", "v"))
            .where(F.col("v").isNotNull())
            .groupBy("file_id").agg(F.array_sort(F.collect_set("pos")).alias("keep")))
    out = rows.join(kept, "file_id").select(
        "file_id", "path", "row_idx",
        F.transform("keep", lambda p: F.get(F.col("cells"), p)).alias("cells"))
    return out


def detect_header(grid: DataFrame) -> DataFrame:
    """Per file: data_start (first row with 2+ numeric cells) and up to two header rows
    above it (nearest rows with a filled cell that are not title rows)."""
    stats = grid.select(
        "file_id", "row_idx",
        F.size(F.filter("cells", _numeric)).alias("n_num"),
        F.size(F.array_distinct(F.transform(F.filter("cells", _filled), _trim))).alias("n_distinct"))
    starts = (stats.groupBy("file_id")
              .agg(F.min(F.when(F.col("n_num") >= 2, F.col("row_idx"))).alias("data_start"))
              .where(F.col("data_start").isNotNull() & (F.col("data_start") > 0)))
    cand = (stats.join(starts, "file_id")
            .where((F.col("row_idx") < F.col("data_start")) & (F.col("n_distinct") >= 2)))
    w = Window.partitionBy("file_id").orderBy(F.col("row_idx").desc())
    heads = (cand.withColumn("k", F.row_number().over(w)).where(F.col("k") <= 2)
             .groupBy("file_id").agg(F.array_sort(F.collect_list("row_idx")).alias("header_rows")))
    return (starts.join(heads, "file_id", "left")
            .select("file_id", F.coalesce("header_rows", F.array().cast("array<int>")).alias("header_rows"),
                    F.col("data_start").cast("int").alias("data_start")))


def flatten_headers(grid: DataFrame, header: DataFrame) -> DataFrame:
    """One label and identifier-style name per file column from its header rows."""
    widths = grid.groupBy("file_id").agg(F.max(F.size("cells")).alias("width"))
    cols = (widths.join(header.select("file_id"), "file_id")
            .select("file_id", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("col_idx"))
            .where(F.col("col_idx") >= 0))
    hrows = (grid.join(header.select("file_id", F.explode("header_rows").alias("row_idx")),
                       ["file_id", "row_idx"])
             .select("file_id", "row_idx", F.posexplode("cells").alias("col_idx", "v")))
    filled = F.when(_filled(F.col("v")), _trim(F.col("v")))
    ffill = F.last(filled, ignorenulls=True).over(
        Window.partitionBy("file_id", "row_idx").orderBy("col_idx")
        .rowsBetween(Window.unboundedPreceding, 0))
    hvals = hrows.withColumn("fv", ffill).where(F.col("fv").isNotNull() & (F.col("fv") != ""))
    per_col = (hvals.groupBy("file_id", "col_idx")
               .agg(F.array_sort(F.collect_list(F.struct("row_idx", "fv"))).alias("vals"))
               .select("file_id", "col_idx",
                       F.array_join(F.array_distinct(F.transform("vals", lambda s: s["fv"])), "_")
                       .alias("joined")))
    out = cols.join(per_col, ["file_id", "col_idx"], "left")
    fallback = F.concat(F.lit("col_"), F.col("col_idx").cast("string"))
    out = out.withColumn("label", F.coalesce(F.when(F.col("joined") != "", F.col("joined")), fallback))
    ident = labels.identifier("label")
    out = out.withColumn("base", F.when(ident != "", ident).otherwise(fallback))
    w = Window.partitionBy("file_id", "base").orderBy("col_idx")
    rn = F.row_number().over(w)
    return out.select("file_id", F.col("col_idx").cast("int").alias("col_idx"), "label",
                      F.when(rn > 1, F.concat("base", F.lit("_"), rn.cast("string")))
                      .otherwise(F.col("base")).alias("name"))


# ---------------------------------------------------------------------------
# Generic statistics tables
# ---------------------------------------------------------------------------


def melt_tables(grid: DataFrame, header: DataFrame, columns: DataFrame) -> DataFrame:
    """Melt generic grids into (period, indicator, value) observations."""
    low = F.lower("name")
    is_period = low.contains("period") | low.contains("year") | low.contains("month") | low.contains("quarter")
    pcol = (columns.groupBy("file_id")
            .agg(F.min(F.when(is_period, F.col("col_idx"))).alias("pc"))
            .select("file_id", F.coalesce("pc", F.lit(0)).alias("period_col")))
    value_cols = (columns.join(pcol, "file_id")
                  .where((F.col("col_idx") != F.col("period_col")) & ~low.contains("note")
                         & ~low.contains("remark") & ~low.contains("footnote"))
                  .select("file_id", "col_idx", "label"))
    rows = (grid.join(header.select("file_id", "data_start"), "file_id").join(pcol, "file_id")
            .where(F.col("row_idx") >= F.col("data_start")))
    rows = dates.with_period(rows.select("file_id", "path", "row_idx", "cells", "period_col"),
                             F.get("cells", F.col("period_col")))
    # Rows without a period are dropped by exploding no cells for them: a separate
    # filter would be pushed below the period parse and inline it into one oversized
    # predicate.
    cells = rows.select("file_id", "path", "row_idx", "period", "period_type",
                        F.posexplode(F.when(F.col("period").isNotNull(), F.col("cells")))
                        .alias("col_idx", "v"))
    # Trim once, parse once, and drop non-numbers without pushing the parse into a
    # predicate (keeps the generated code of this stage small).
    cells = cells.withColumn("__t", _trim(F.col("v")))
    cells = cells.withColumn("value", _number_of_trimmed(F.col("__t")))
    cells = keep_rows(cells, F.col("value").isNotNull()).drop("__t", "v")
    out = cells.join(value_cols, ["file_id", "col_idx"])
    return out.select(
        "file_id", "row_idx", F.col("col_idx").cast("int").alias("col_idx"), "period", "period_type",
        labels.indicator_category("label").alias("category"), F.col("label").alias("indicator"),
        "value", labels.indicator_unit("label").alias("unit"),
        base_name("path").alias("source_file"))


# ---------------------------------------------------------------------------
# Material price layout
# ---------------------------------------------------------------------------


def locate_price_header(grid: DataFrame) -> DataFrame:
    """Header row of the price layout and its name, unit and price column positions."""
    trimmed = F.transform("cells", lambda x: F.coalesce(_trim(x), F.lit("")))
    joined = F.array_join(trimmed, " ")
    tier = (F.when(joined.contains("Materials") & (joined.contains("HK$") | joined.contains("Unit")), 1)
            .when(F.exists(trimmed, lambda x: x.contains("HK$")), 2))
    rows = grid.select("file_id", "row_idx", "cells", tier.alias("tier")).where(F.col("tier").isNotNull())
    best = (rows.groupBy("file_id")
            .agg(F.min_by(F.struct("row_idx", "cells"), F.struct("tier", "row_idx")).alias("h")))
    low = F.transform("h.cells", lambda x: F.lower(F.coalesce(_trim(x), F.lit(""))))

    def first(pred) -> Column:
        pos = F.array_position(F.transform(low, pred), True)
        return F.when(pos > 0, (pos - 1).cast("int"))

    out = best.select("file_id", F.col("h.row_idx").alias("header_row"),
                      first(lambda x: x == "materials").alias("name_col"),
                      first(lambda x: x == "unit").alias("unit_col"),
                      first(lambda x: x.contains("hk$")).alias("price_col"))
    return out.where(F.col("name_col").isNotNull() & F.col("price_col").isNotNull())


def extract_title_period(grid: DataFrame, header: DataFrame) -> DataFrame:
    """Release month from the title cells above the price header (first match wins)."""
    above = (grid.join(header.select("file_id", "header_row"), "file_id")
             .where(F.col("row_idx") < F.col("header_row"))
             .select("file_id", "row_idx", F.posexplode("cells").alias("col_idx", "v")))
    above = above.withColumn("period", dates.title_period(F.col("v"))).where(F.col("period").isNotNull())
    return (above.groupBy("file_id")
            .agg(F.min_by("period", F.struct("row_idx", "col_idx")).alias("period"))
            .select("file_id", "period", F.lit("monthly").alias("period_type")))


def extract_price_rows(grid: DataFrame, header: DataFrame, period: DataFrame) -> DataFrame:
    """Every priced material row below the header as a monthly price observation."""
    rows = (grid.join(header, "file_id").join(period, "file_id")
            .where(F.col("row_idx") > F.col("header_row")))
    price = F.get("cells", F.col("price_col"))
    name = F.get("cells", F.col("name_col"))
    unit = F.when(F.col("unit_col").isNotNull(), _trim(F.get("cells", F.col("unit_col"))))
    return (rows.where(_numeric(price))
            .select("file_id", "row_idx", "period", "period_type",
                    F.lit("material_wholesale_price").alias("category"),
                    F.coalesce(labels.display_label(name), F.lit("")).alias("indicator"),
                    _number(price).alias("value"),
                    F.when(unit != "", unit).alias("unit"),
                    base_name("path").alias("source_file"), name.alias("raw_name")))


def price_observations(pruned: DataFrame) -> DataFrame:
    """Price-layout observations of pruned grids (header, title period, priced rows)."""
    header = locate_price_header(pruned)
    period = extract_title_period(pruned, header)
    return extract_price_rows(pruned, header, period)


def generic_observations(pruned: DataFrame, exclude: DataFrame) -> DataFrame:
    """Generic-table observations of pruned grids whose file ids are not in ``exclude``.

    Headers and columns are few but take several passes over the grids, so they are found once.
    """
    work_dir(pruned.sparkSession)
    grid = pruned.join(exclude.select("file_id").distinct(), "file_id", "left_anti")
    header = detect_header(grid).checkpoint(eager=True)
    columns = flatten_headers(grid, header).checkpoint(eager=True)
    return melt_tables(grid, header, columns)
