"""Typed scans of the stored and landed tables.

Every table lives as ``<root>/<name>.parquet``. ``read_table`` selects only the
columns a job needs so that Parquet column pruning and filter pushdown reach the
scan. ``file_order`` adds the row's position in its file, which is what "last row
in file order" means for revised figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
               file_order: bool = False) -> DataFrame:
    """Read one stored table, optionally projected and with a file-order column ``_ord``."""
    df = spark.read.parquet(table_path(root, name))
    cols: list[Column | str] = list(columns) if columns else list(df.columns)
    if file_order:
        # (file name, row index) orders rows exactly as they were written.
        cols.append(F.struct(F.col("_metadata.file_path").alias("f"),
                             F.col("_metadata.row_index").alias("r")).alias("_ord"))
    return df.select(*cols)


AWARD_COLUMNS = ["id", "tender_ref", "award_date", "contractor_name", "contractor_brn",
                 "contract_value", "contract_value_currency", "source", "source_url", "first_seen"]
TENDER_COLUMNS = ["id", "source", "tender_ref", "title_en", "procurement_category", "issuing_dept",
                  "publication_date", "closing_date", "status", "estimated_value", "tender_url",
                  "raw_html", "first_seen", "last_updated"]
CONTRACTOR_COLUMNS = ["id", "name_en", "name_zh", "category", "group_code", "status", "source_url",
                      "first_seen", "last_updated"]
COMPANY_COLUMNS = ["brn", "english_name", "chinese_name", "registered_address", "company_type",
                   "date_of_incorporation", "source", "first_seen", "last_updated"]
MANIFEST_COLUMNS = ["url", "path", "sha256", "size", "first_seen"]

# Columns that identify a re-appended award copy: everything but id and first_seen.
AWARD_CONTENT_COLUMNS = ["tender_ref", "award_date", "contractor_name", "contractor_brn",
                         "contract_value", "contract_value_currency", "source", "source_url"]


def awards(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "award_store", columns or AWARD_COLUMNS)


def tenders(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "tender_store", columns or TENDER_COLUMNS)


def distinct_awards(spark: SparkSession, root: str) -> DataFrame:
    """Stored awards with re-appended copies collapsed (equal in all but id and first_seen).

    The smallest id of each group is kept so the result is deterministic.
    """
    df = awards(spark, root)
    return (df.groupBy(*AWARD_CONTENT_COLUMNS)
            .agg(F.min("id").alias("id"), F.min("first_seen").alias("first_seen"))
            .select(*AWARD_COLUMNS))


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly index with one row per (year, quarter): the later row is the revision."""
    df = read_table(spark, root, "price_index", ["year", "quarter", "rlb", "asd"], file_order=True)
    return (df.groupBy("year", "quarter")
            .agg(F.max_by(F.struct("rlb", "asd"), "_ord").alias("v"))
            .select("year", "quarter", F.col("v.rlb").alias("rlb"), F.col("v.asd").alias("asd")))
