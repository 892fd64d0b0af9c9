"""Landed web pages: table rows, script record arrays, inline award arrays and links.

Pages are ``web_pages(page_id, url, source, fetched_at, body)``. Cheap native filters
(source, ``rlike('(?i)<tr')``) run before any Python stage so only candidate pages
reach the per-page parsers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from costlake.session import ship_package, snapshot_path, work_dir
from costlake.sources import tables
from costlake.sources.parsing import parse_rows

ROW_SCHEMA = ("page_id bigint, url string, source string, fetched_at timestamp_ntz, "
              "table_idx int, row_idx int, cells array<string>, href string, raw_html string, reason string")


def web_pages(spark: SparkSession, root: str, sources: list[str] | None = None) -> DataFrame:
    df = tables.read_table(spark, root, "web_pages", ["page_id", "url", "source", "fetched_at", "body"])
    if sources:
        df = df.where(F.col("source").isin(*sources))
    return df


def _rows_fn(sep: str):
    def parse(pages: Iterable[tuple]) -> Iterator[tuple]:
        from costlake.sources.html_rows import table_rows
        for pid, url, src, ts, body in pages:
            rows, reason = table_rows(body or "", sep)
            for t_idx, r_idx, cells, href, raw in rows:
                yield pid, url, src, ts, t_idx, r_idx, cells, href, raw, None
            if reason:
                yield pid, url, src, ts, None, None, None, None, None, reason
    return parse


def html_rows(pages: DataFrame, sep: str = " ", keep_empty: bool = True) -> DataFrame:
    """Every table row of every page holding a '<tr'; cells are text nodes joined by ``sep``.
    Pages that cannot be read to their end are written to rejects; their rows up to there stay."""
    cand = pages.where(F.col("body").rlike("(?i)<tr")).select(
        "page_id", "url", "source", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "body")
    rows = parse_rows(cand, _rows_fn(sep), ROW_SCHEMA)
    # Parsed rows feed several branches downstream (header maps, keyed and loose
    # inserts); materialize them once so the Python parse runs once per page.
    work_dir(pages.sparkSession)
    rows = rows.checkpoint(eager=True)
    page_rejects(rows).write.parquet(snapshot_path(pages.sparkSession, "rejects/web_pages"))
    rows = rows.where(F.col("reason").isNull()).drop("reason")
    if not keep_empty:
        rows = rows.where(F.exists("cells", lambda c: c != ""))
    return rows


def page_rejects(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNotNull()).select("page_id", "url", "reason")


def extract_html_rows(spark: SparkSession, root: str, sep: str = " ") -> DataFrame:
    """Table rows of every landed page, all-empty rows dropped."""
    rows = html_rows(web_pages(spark, root), sep, keep_empty=False)
    return rows.select("page_id", "table_idx", "row_idx", "cells", "href")


@pandas_udf(ArrayType(StringType()))
def _script_objects(body: pd.Series) -> pd.Series:
    from costlake.sources.html_rows import script_objects
    return body.map(lambda b: script_objects(b))


@pandas_udf(ArrayType(StringType()))
def _inline_award_objects(body: pd.Series) -> pd.Series:
    from costlake.sources.html_rows import script_objects
    return body.map(lambda b: script_objects(b, "contractsAwardedJSON"))


def _records(objs: DataFrame) -> DataFrame:
    """Parse each object text into a map; keys may be bare, a trailing comma is tolerated."""
    cleaned = F.regexp_replace(F.col("obj"), r",\s*}\s*$", "}")
    opts = {"allowUnquotedFieldNames": "true", "allowBackslashEscapingAnyCharacter": "true",
            "mode": "PERMISSIVE"}
    return objs.withColumn("record", F.from_json(cleaned, "map<string,string>", opts))


def script_records(pages: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, pos, record) for each object of the array assigned last;
    ``record`` is NULL for objects that cannot be read."""
    ship_package(pages.sparkSession)
    objs = pages.select("page_id", "url", "fetched_at",
                        F.posexplode(_script_objects("body")).alias("pos", "obj"))
    return _records(objs)


def inline_award_records(pages: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, pos, record) for each object of ``contractsAwardedJSON``."""
    ship_package(pages.sparkSession)
    cand = pages.where(F.col("body").contains("contractsAwardedJSON"))
    objs = cand.select("page_id", "url", "fetched_at",
                       F.posexplode(_inline_award_objects("body")).alias("pos", "obj"))
    return _records(objs)


def extract_script_records(spark: SparkSession, root: str) -> DataFrame:
    """Record maps of the contractor-script arrays; unreadable objects are counted per
    page and the counts written as a report snapshot."""
    work_dir(spark)
    recs = script_records(web_pages(spark, root, ["devb"])).checkpoint(eager=True)
    skipped_objects(recs).write.parquet(snapshot_path(spark, "reports/script_objects_skipped"))
    return recs.where(F.col("record").isNotNull()).select("page_id", F.col("pos").cast("int").alias("pos"),
                                                         "record")


def skipped_objects(recs: DataFrame) -> DataFrame:
    return recs.groupBy("page_id").agg(F.count_if(F.col("record").isNull()).alias("skipped"))


@pandas_udf(StringType())
def resolve_url(base: pd.Series, ref: pd.Series) -> pd.Series:
    """``ref`` resolved against ``base`` as a URL reference (NULL ref stays NULL)."""
    from urllib.parse import urljoin
    return pd.Series([urljoin(b, r) if isinstance(r, str) and isinstance(b, str) else None
                      for b, r in zip(base, ref)])
