"""Landed release files: listing, archive expansion, grid decoding, XML items, rejects.

A *files* DataFrame has ``file_id bigint, path string, content binary``. The landed
``release_files`` table is one; the members of ZIP archives form another, with an
id derived from the member path. Decoding runs per file inside tasks;
row numbers are assigned while decoding because position carries meaning in a grid.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.text import base_name, file_stem, lower_suffix, parent_dir
from costlake.sources import tables
from costlake.sources.parsing import parse_rows

DATA_SUFFIXES = ["csv", "xlsx", "xls", "zip", "xml"]

GRID_SCHEMA = "file_id bigint, path string, row_idx int, cells array<string>, encoding string"
MEMBER_SCHEMA = "file_id bigint, member string, member_path string, length bigint, content binary"
ITEM_SCHEMA = "file_id bigint, path string, pos int, fields map<string,string>"
REJECT_SCHEMA = "file_id bigint, path string, reason string"


def release_files(spark: SparkSession, root: str, with_content: bool = True) -> DataFrame:
    cols = ["file_id", "path", "modified_at", "length"] + (["content"] if with_content else [])
    return tables.read_table(spark, root, "release_files", cols)


def _is_masterdata(path) -> F.Column:
    return (lower_suffix(path) == "xml") & F.lower(file_stem(path)).contains("masterdata")


def _is_metadata(path) -> F.Column:
    return (lower_suffix(path) == "xml") & F.lower(file_stem(path)).contains("metadata")


def data_file_filter(path: str = "path") -> F.Column:
    """Files that may hold data: csv, xlsx, xls, zip, and masterdata XML (any case)."""
    suffix = lower_suffix(path)
    return suffix.isin("csv", "xlsx", "xls", "zip") | _is_masterdata(F.col(path))


def scan_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """List the landed files that hold data, with base name, kind and byte length."""
    df = release_files(spark, root)
    suffix = lower_suffix("path")
    kind = (F.when(suffix == "csv", "csv").when(suffix.isin("xlsx", "xls"), "excel")
            .when(suffix == "zip", "zip").when(suffix == "xml", "xml"))
    return (df.where(data_file_filter())
            .select("file_id", "path", base_name("path").alias("name"), kind.alias("kind"),
                    F.length("content").cast("bigint").alias("length")))


# ---------------------------------------------------------------------------
# Archives
# ---------------------------------------------------------------------------


def _expand(files: Iterable[tuple]) -> Iterator[tuple]:
    from costlake.sources.decoders import Unreadable, zip_members
    for fid, path, content in files:
        try:
            members = zip_members(content)
        except Unreadable:
            continue
        for name, data in members:
            yield fid, name, f"{path}/{name}", len(data), data


def expand_archives(files: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """One row per member of every readable ZIP archive; ``done`` lists expanded paths."""
    zips = files.where(lower_suffix("path") == "zip").select("file_id", "path", "content")
    if done is not None:
        zips = zips.join(done.select(F.col("path")), "path", "left_anti")
    return parse_rows(zips.select("file_id", "path", "content"), _expand, MEMBER_SCHEMA)


def member_files(members: DataFrame) -> DataFrame:
    """Archive members as a files DataFrame (id from the member path)."""
    return members.select(F.xxhash64("member_path").alias("file_id"),
                          F.col("member_path").alias("path"), "content")


def all_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files plus the members of their archives, as one files DataFrame."""
    files = release_files(spark, root).select("file_id", "path", "content")
    members = member_files(expand_archives(files))
    return files.unionByName(members)


# ---------------------------------------------------------------------------
# Grids
# ---------------------------------------------------------------------------


def _decode_grids(files: Iterable[tuple]) -> Iterator[tuple]:
    from costlake.sources.decoders import Unreadable, csv_rows, xlsx_rows
    for fid, path, content in files:
        try:
            rows, enc = csv_rows(content) if path.lower().endswith(".csv") else (xlsx_rows(content), None)
        except Unreadable:
            continue
        for i, cells in enumerate(rows):
            yield fid, path, i, cells, enc


def read_grids(files: DataFrame, kinds: tuple[str, ...] = ("csv", "xlsx")) -> DataFrame:
    """Decode CSV and/or XLSX files into grid rows (file_id, path, row_idx, cells, encoding).

    The result is hash-partitioned by ``file_id`` so that every later per-file window,
    aggregate and join reuses this one shuffle.
    """
    picked = files.where(lower_suffix("path").isin(*kinds)).select("file_id", "path", "content")
    return parse_rows(picked, _decode_grids, GRID_SCHEMA).repartition("file_id")


def read_csv_grids(spark: SparkSession, root: str) -> DataFrame:
    """Every landed CSV file decoded into a headerless grid with row numbers."""
    return read_grids(release_files(spark, root), ("csv",))


def read_excel_grids(spark: SparkSession, root: str) -> DataFrame:
    """The first sheet of every landed XLSX workbook as a headerless grid."""
    return read_grids(release_files(spark, root), ("xlsx",)).drop("encoding")


# ---------------------------------------------------------------------------
# XML items
# ---------------------------------------------------------------------------


def _xml_items(files: Iterable[tuple]) -> Iterator[tuple]:
    from costlake.sources.decoders import Unreadable, xml_items
    for fid, path, content in files:
        try:
            items = xml_items(content)
        except Unreadable:
            continue
        for pos, fields in enumerate(items):
            yield fid, path, pos, list(fields.items())


def read_xml_items(files: DataFrame, which: str) -> DataFrame:
    """Every <item> of masterdata (``which='masterdata'``) or metadata XML files."""
    pick = _is_masterdata(F.col("path")) if which == "masterdata" else _is_metadata(F.col("path"))
    return parse_rows(files.where(pick).select("file_id", "path", "content"), _xml_items, ITEM_SCHEMA)


# ---------------------------------------------------------------------------
# Rejects
# ---------------------------------------------------------------------------


def _check_files(files: Iterable[tuple]) -> Iterator[tuple]:
    from costlake.sources.decoders import Unreadable, decode_text, xlsx_rows, xml_items, zip_members
    for fid, path, data in files:
        low = path.lower()
        stem = low.rsplit("/", 1)[-1].rsplit(".", 1)[0]
        reason = None
        try:
            if low.endswith(".xls"):
                reason = "unsupported format"
            elif low.endswith(".zip"):
                zip_members(data)
            elif low.endswith(".xlsx"):
                xlsx_rows(data)
            elif low.endswith(".xml"):
                if "masterdata" in stem or "metadata" in stem:
                    xml_items(data)
                else:
                    reason = "not a data file"
            elif low.endswith(".csv"):
                decode_text(data)
            else:
                reason = "not a data file"
        except Unreadable:
            reason = "unreadable"
        if reason is not None:
            yield fid, path, reason


def file_rejects(files: DataFrame) -> DataFrame:
    """Files that cannot be read as data, one reason each (first reason wins)."""
    return parse_rows(files.select("file_id", "path", "content"), _check_files, REJECT_SCHEMA)
