"""One quarterly index of material costs, chained from all published prices, beside the tender price indices.

Materials come and go, and their units differ, so prices are never added up. From one quarter to the next the
index moves by the geometric mean of the price changes of all materials priced in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.operators import grids as G
from costlake.plans.observations import name_by_codelist, xml_codelist, xml_observations
from costlake.session import snapshot_path, work_dir, write_snapshot
from costlake.sources import files as FS
from costlake.sources import tables

PRICE = ["period", "indicator", "unit", "source_file", "value"]


def published_prices(files: DataFrame) -> DataFrame:
    """Monthly material prices of price-layout grids and of XML releases, other XML statistics left out."""
    grids = G.price_observations(G.prune_empty(FS.read_grids(files)))
    items = xml_observations(files).where("stat_var is null or stat_var = 'PRICE'")
    return grids.select(*PRICE).unionByName(name_by_codelist(items, xml_codelist(files)).select(*PRICE))


def quarterly_prices(prices: DataFrame) -> DataFrame:
    """``year``, ``quarter``, ``indicator``, ``unit`` and the mean monthly ``price``. Of several prices of a month
    the one with the largest (source_file, value) counts; prices must be above 0 and months real."""
    month = F.when(F.col("period").rlike("^[0-9]{4}-[0-9]{2}$"), F.try_to_date(F.concat("period", F.lit("-01")), "yyyy-MM-dd"))
    series = [F.coalesce(c, F.lit("")).alias(c) for c in ("indicator", "unit")]
    monthly = (prices.where("value > 0").select(month.alias("month"), *series, F.struct("source_file", "value").alias("p")).where("month is not null")
               .groupBy("month", "indicator", "unit").agg(F.max("p").alias("p")))
    return (monthly.groupBy(F.year("month").alias("year"), F.quarter("month").alias("q"), "indicator", "unit")
            .agg(F.avg("p.value").alias("price")))


def chained_index(quarterly: DataFrame) -> DataFrame:
    """``year``, ``q``, ``series`` and ``material_index`` for every quarter with a price, 100 in the first one."""
    # One row per calendar quarter: these windows stay small however many prices there are.
    in_order = Window.orderBy("year", "q")
    quarters = quarterly.select("year", "q").distinct().select("year", "q", F.row_number().over(in_order).alias("n"))
    priced = quarterly.join(F.broadcast(quarters), ["year", "q"])
    by_series = Window.partitionBy("indicator", "unit").orderBy("n")
    follows = F.lag("n").over(by_series) == F.col("n") - 1
    moves = priced.withColumn("move", F.when(follows, F.ln("price") - F.ln(F.lag("price").over(by_series))))
    steps = moves.groupBy("year", "q").agg(F.count(F.lit(1)).alias("series"), F.coalesce(F.avg("move"), F.lit(0.0)).alias("step"))
    return steps.select("year", "q", "series", (100 * F.exp(F.sum("step").over(in_order))).alias("material_index"))


def beside_tender_prices(index: DataFrame, tender_prices: DataFrame) -> DataFrame:
    """Add ``rlb_index`` and ``asd_index``: the tender price indices in percent of the first row's quarter."""
    joined = index.withColumn("quarter", F.concat(F.lit("Q"), F.col("q"))).join(tender_prices, ["year", "quarter"], "left")
    first = Window.orderBy("year", "quarter").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def percent(c: str):
        value = F.when(F.col(c) != 0, F.col(c))
        return (100 * value / F.first(value).over(first)).alias(f"{c}_index")
    return joined.select("year", "quarter", "series", "material_index", percent("rlb"), percent("asd"))


def build_material_cost_index(spark: SparkSession, root: str) -> DataFrame:
    """The chained cost index of all landed releases, archive members included; written as a table."""
    work_dir(spark)
    quarterly = quarterly_prices(published_prices(FS.all_files(spark, root))).checkpoint()
    out = beside_tender_prices(chained_index(quarterly), tables.price_index(spark, root))
    return write_snapshot(out, snapshot_path(spark, "material_cost_index"))
