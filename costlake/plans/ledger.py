"""The procurement ledger: every stored tender and every clean award in one table,
with parsed dates, ordered by date with awards first on ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions import dates, text
from costlake.operators.ranking import global_rank
from costlake.plans.awards import conform_awards, ledger_awards
from costlake.session import snapshot_path
from costlake.sources import sinks, tables

LEDGER_COLUMNS = ["rank", "record_type", "source", "tender_ref", "title", "contractor_name",
                  "contractor_brn", "contract_value", "currency", "status", "award_date",
                  "publication_date", "closing_date", "url"]

def ledger(awards: DataFrame, tenders: DataFrame) -> DataFrame:
    """Union the clean awards and all tenders into ledger rows with a total order."""
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("date")
    a = ledger_awards(conform_awards(awards), date_out="award_day").select(
        F.col("id"),
        F.lit("award").alias("record_type"), "source", "tender_ref",
        null_s.alias("title"), "contractor_name", "contractor_brn", "contract_value",
        F.coalesce("contract_value_currency", F.lit("HKD")).alias("currency"),
        F.lit("awarded").alias("status"),
        F.col("award_day").alias("award_date"),
        null_d.alias("publication_date"), null_d.alias("closing_date"),
        F.col("source_url").alias("url"))
    tenders = dates.with_date(tenders, "publication_date", "pub_day")
    tenders = dates.with_date(tenders, "closing_date", "close_day")
    t = tenders.select(
        F.col("id"), F.lit("tender").alias("record_type"),
        text.blank_to_null("source").alias("source"),
        text.blank_to_null("tender_ref").alias("tender_ref"),
        text.blank_to_null("title_en").alias("title"),
        null_s.alias("contractor_name"), null_s.alias("contractor_brn"),
        F.lit(None).cast("double").alias("contract_value"), null_s.alias("currency"),
        F.coalesce(text.blank_to_null("status"), F.lit("open")).alias("status"),
        null_d.alias("award_date"),
        F.col("pub_day").alias("publication_date"),
        F.col("close_day").alias("closing_date"),
        text.blank_to_null("tender_url").alias("url"))
    rows = a.unionByName(t).withColumn(
        "sort_date", F.coalesce("award_date", "publication_date", "closing_date"))
    return rows


def build_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Build, rank and write the ledger (CSV with header, blanks for NULL)."""
    aw = tables.awards(spark, root)
    tn = tables.tenders(spark, root, ["id", "source", "tender_ref", "title_en", "status",
                                      "publication_date", "closing_date", "tender_url"])
    rows = ledger(aw, tn)
    ranked = global_rank(rows, [F.col("sort_date").asc_nulls_last(), F.col("record_type"),
                                F.col("id")])
    out = ranked.select(*LEDGER_COLUMNS)
    sinks.write_csv(out, snapshot_path(spark, "ledger") + "/csv")
    return out
