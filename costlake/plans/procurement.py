"""Procurement loads: landed pages and award CSV rows into the keyed stores.

Each publisher's layout has an extractor (header-mapped tables, positional tables,
listings joined to detail pages, script arrays, inline JSON arrays, published CSV
rows). Extracted rows carry an explicit order ``_ord`` so "first" and "last" are
well defined, and are merged into the stored tables with the keyed operators of
``costlake.operators.merge``. Every load returns the whole new store and writes it
as a new snapshot; replaying a batch inserts no keyed row twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions import dates, labels, money, text
from costlake.operators import merge
from costlake.session import ship_package, snapshot_path, work_dir, write_snapshot
from costlake.sources import pages as P
from costlake.sources import tables
from costlake.sources.registry import registry_records, responses

AWARD_COLUMNS = tables.AWARD_COLUMNS
TENDER_OUT = ["id", "source", "tender_ref", "title_en", "publication_date", "closing_date", "status",
              "tender_url", "raw_html", "first_seen", "last_updated"]

# Header keyword rules, in order; a header cell takes the first rule it matches.
TENDER_RULES = [("tender_ref", ["reference", "ref"]), ("title_en", ["description", "title"]),
                ("publication_date", ["issue", "publication"]), ("closing_date", ["closing"])]
RENTAL_RULES = [("estate", ["estate", "district"]), ("shop", ["shop", "no"]), ("area", ["area"]),
                ("rent", ["rent", "price"]), ("trade", ["trade", "business"]),
                ("date", ["closing", "date"])]
# Rental columns by position when the header matches no rule.
RENTAL_POSITIONS = {"estate": 1, "shop": 2, "area": 3, "trade": 5, "rent": 6, "date": 7}
# Works-category columns of the approved-contractor scripts.
CATEGORY_FIELDS = [("e_buildings", "Buildings"), ("e_port", "Port Works"),
                   ("e_road", "Roads & Drainage"), ("e_site", "Site Formation"),
                   ("e_water", "Waterworks")]
AWARD_KEY = ["source", "tender_ref", "contractor_name", "award_date"]
TENDER_KEY = ["source", "tender_ref", "title_en", "closing_date"]


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def batch_time(df: DataFrame, col: str) -> datetime | None:
    """The batch timestamp: the latest landing time among the batch's inputs."""
    row = df.agg(F.max(col).alias("m")).collect()
    return row[0]["m"] if row else None


def _nonblank(c: Column) -> Column:
    t = text.utrim(c)
    return c.isNotNull() & (t != "")


# ---------------------------------------------------------------------------
# Header mapping
# ---------------------------------------------------------------------------


def rule_field(cell: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """The field of the first rule with a word in ``cell``. Words have no white space, so the cell is not trimmed."""
    low = F.lower(cell)
    expr = None
    for field, words in rules:
        hit = None
        for w in words:
            h = low.contains(w)
            hit = h if hit is None else hit | h
        expr = F.when(hit, F.lit(field)) if expr is None else expr.when(hit, F.lit(field))
    return expr


def map_columns(rows: DataFrame, rules: list[tuple[str, list[str]]]) -> DataFrame:
    """Per (page, table): the first row with a keyword hit and its field -> column map
    (a cell takes its first matching rule; the last column wins a field)."""
    cells = rows.select("page_id", "table_idx", "row_idx",
                        F.posexplode("cells").alias("col_idx", "cell"))
    # Few cells hold a keyword. They are kept, so that the search through all cells runs once.
    work_dir(rows.sparkSession)
    hits = cells.withColumn("field", rule_field(F.col("cell"), rules)).where(F.col("field").isNotNull()).checkpoint(eager=True)
    header = hits.groupBy("page_id", "table_idx").agg(F.min("row_idx").alias("header_row"))
    at_header = hits.join(header, ["page_id", "table_idx"]).where(F.col("row_idx") == F.col("header_row"))
    per_field = at_header.groupBy("page_id", "table_idx", "header_row", "field").agg(
        F.max("col_idx").cast("int").alias("col"))
    return per_field.groupBy("page_id", "table_idx", "header_row").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "col"))).alias("col_map"))


def map_columns_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Header row and field -> column map of every page table. The fields carry plain names."""
    rows = P.html_rows(P.web_pages(spark, root), sep="", keep_empty=False)
    rules = [("title" if field == "title_en" else field, words) for field, words in TENDER_RULES]
    return map_columns(rows, rules)


def _field(cells: str, col_map: str, field: str) -> Column:
    idx = F.col(col_map)[field]
    return F.when(idx.isNotNull(), text.utrim(F.get(F.col(cells), idx)))


def _ord(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


# ---------------------------------------------------------------------------
# Extractors
# ---------------------------------------------------------------------------


def housing_rows(pages: DataFrame) -> DataFrame:
    """Table rows of the housing pages."""
    return P.html_rows(pages.where(F.col("source") == "ha"), sep="")


def ha_tender_rows(pages: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Housing tenders from header-mapped tables (title required); ``rows`` are the pages' ``housing_rows``, if read before."""
    rows = housing_rows(pages) if rows is None else rows
    maps = map_columns(rows.where(F.exists("cells", lambda c: c != "")), TENDER_RULES).where(
        F.map_contains_key("col_map", "title_en"))
    data = rows.join(maps, ["page_id", "table_idx"]).where(F.col("row_idx") > F.col("header_row"))
    title = _field("cells", "col_map", "title_en")
    url = F.when(F.col("href").isNotNull() & (F.col("href") != ""),
                 P.resolve_url(F.col("url"), F.col("href"))).otherwise(F.col("url"))
    out = data.select(
        F.lit("ha").alias("source"), _field("cells", "col_map", "tender_ref").alias("tender_ref"),
        title.alias("title_en"),
        _field("cells", "col_map", "publication_date").alias("publication_date"),
        _field("cells", "col_map", "closing_date").alias("closing_date"),
        F.lit("open").alias("status"), url.alias("tender_url"), "raw_html", "fetched_at",
        _ord("page_id", "table_idx", "row_idx").alias("_ord"))
    return out.where(_nonblank(F.col("title_en")))


def gazette_rows(pages: DataFrame) -> DataFrame:
    """Gazette notices by position: ref, title, closing date (header rows included)."""
    rows = P.html_rows(pages.where(F.col("source") == "gld_egazette"), sep="")
    rows = rows.where(F.size("cells") >= 2)
    ref = text.utrim(F.get("cells", 0))
    title = text.utrim(F.get("cells", 1))
    out = rows.select(
        F.lit("gld_egazette").alias("source"), ref.alias("tender_ref"), title.alias("title_en"),
        F.lit(None).cast("string").alias("publication_date"),
        text.utrim(F.get("cells", 2)).alias("closing_date"), F.lit("open").alias("status"),
        F.col("url").alias("tender_url"), "raw_html", "fetched_at",
        _ord("page_id", "table_idx", "row_idx").alias("_ord"))
    return out.where(_nonblank(F.col("tender_ref")) | _nonblank(F.col("title_en")))


def rental_rows(pages: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Shop rental awards: header is the first row of 2+ cells; keyword or default columns. ``rows`` as for tenders."""
    rows = (housing_rows(pages) if rows is None else rows).where(F.size("cells") >= 2)
    first = rows.groupBy("page_id", "table_idx").agg(F.min("row_idx").alias("header_row"))
    head = (rows.join(first, ["page_id", "table_idx"]).where(F.col("row_idx") == F.col("header_row"))
            .where(F.lower(F.array_join("cells", " ")).contains("shop")))
    hits = (head.select("page_id", "table_idx", "header_row",
                        F.posexplode("cells").alias("col_idx", "cell"))
            .withColumn("field", rule_field(F.col("cell"), RENTAL_RULES)))
    per_field = hits.groupBy("page_id", "table_idx", "header_row", "field").agg(
        F.max("col_idx").cast("int").alias("col"))
    maps = per_field.groupBy("page_id", "table_idx", "header_row").agg(
        F.map_from_entries(F.collect_list(
            F.when(F.col("field").isNotNull(), F.struct("field", "col")))).alias("found"))
    defaults = F.create_map(*[x for k, v in RENTAL_POSITIONS.items() for x in (F.lit(k), F.lit(v))])
    maps = maps.withColumn("col_map", F.when(F.size("found") > 0, F.col("found")).otherwise(defaults))
    data = rows.join(maps, ["page_id", "table_idx"]).where(F.col("row_idx") > F.col("header_row"))

    def cell(field: str) -> Column:
        return F.coalesce(_field("cells", "col_map", field), F.lit(""))

    out = data.select(
        cell("shop").alias("tender_ref"), cell("date").alias("award_date"),
        F.concat(cell("estate"), F.lit(" / "), cell("trade")).alias("contractor_name"),
        F.lit(None).cast("string").alias("contractor_brn"),
        money.rent_value(cell("rent")).alias("contract_value"),
        F.lit("HKD").alias("contract_value_currency"), F.lit("ha").alias("source"),
        F.col("url").alias("source_url"), "fetched_at",
        cell("estate").alias("_estate"), _ord("page_id", "table_idx", "row_idx").alias("_ord"))
    return out.where((F.col("_estate") != "") | (F.col("tender_ref") != "")).drop("_estate")


def _award_frame(df: DataFrame, source: str, url: Column) -> DataFrame:
    return df.select(
        "tender_ref", "award_date", "contractor_name",
        F.lit(None).cast("string").alias("contractor_brn"), "contract_value",
        F.lit("HKD").alias("contract_value_currency"), F.lit(source).alias("source"),
        url.alias("source_url"), "fetched_at", "_ord")


def _iso(df: DataFrame, src: str, out: str) -> DataFrame:
    return dates.with_date(df, src, "__iso").withColumn(
        out, F.date_format("__iso", "yyyy-MM-dd")).drop("__iso")


def positional_award_rows(pages: DataFrame) -> DataFrame:
    """Highway awards by position; sums in millions, scaled in decimal."""
    rows = P.html_rows(pages.where(F.col("source") == "hyd"), sep=" ")
    joined = F.lower(F.array_join("cells", " "))
    rows = rows.where((F.size("cells") >= 5)
                      & ~(joined.contains("contract no.") & joined.contains("contractor name")))
    df = rows.select("url", "fetched_at", text.utrim(F.get("cells", 0)).alias("tender_ref"),
                     F.get("cells", 2).alias("raw_date"),
                     text.utrim(F.get("cells", 3)).alias("contractor_name"),
                     money.published_money(F.get("cells", 5), 1_000_000).cast("double").alias("contract_value"),
                     _ord("page_id", "table_idx", "row_idx").alias("_ord"))
    df = _iso(df, "raw_date", "award_date")
    return _award_frame(df.where(~text.is_blank_or_dash("contractor_name")), "hyd", F.col("url"))


def listing_rows(pages: DataFrame) -> DataFrame:
    """Civil engineering contract listings, each with the URL of its detail page."""
    rows = P.html_rows(pages.where(F.col("source") == "cedd"), sep=" ").where(
        (F.col("table_idx") == 0) & (F.col("row_idx") > 0) & (F.size("cells") >= 3))
    cell0 = F.get("cells", 0)
    reference = text.labelled_value(F.array(cell0), "Contract No.")
    token = F.coalesce(F.get(F.split(reference, r"(?U)\s"), 0), F.lit(""))
    listing = rows.select(
        F.when(token != "", token).otherwise(cell0).alias("tender_ref"),
        F.get("cells", 2).alias("raw_date"), F.col("href").alias("detail_url"), "fetched_at",
        _ord("page_id", "table_idx", "row_idx").alias("_ord"))
    return _iso(listing, "raw_date", "award_date")


def detail_rows(pages: DataFrame) -> DataFrame:
    """Contractor and awarded sum of each civil engineering detail page."""
    ship_package(pages.sparkSession)
    details = pages.where((F.col("source") == "cedd") & ~F.lower("body").contains("<table")).select(
        F.col("url").alias("detail_url"), text.text_lines(F.col("body")).alias("lines"))
    amount = text.labelled_value(F.col("lines"), "Awarded Sum (million)")
    number = F.when(amount.startswith("HK$"), F.substring_index(text.utrim(F.replace(amount, F.lit("HK$"), F.lit(""))), " ", 1))
    return details.select(
        "detail_url", text.labelled_value(F.col("lines"), "Contractor").alias("contractor_name"),
        money.published_money(number, 1_000_000).cast("double").alias("contract_value"))


def join_details(listing: DataFrame, details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(awards, listing rows without a detail page), joined on the detail URL."""
    joined = listing.join(details, "detail_url", "inner")
    missing = listing.join(details.select("detail_url"), "detail_url", "left_anti")
    awards = _award_frame(joined.where(~text.is_blank_or_dash("contractor_name")), "cedd",
                          F.col("detail_url"))
    return awards, missing


def listing_award_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``join_details`` of the listings and detail pages among ``pages``."""
    return join_details(listing_rows(pages), detail_rows(pages))


def inline_award_rows(pages: DataFrame) -> DataFrame:
    """Architectural awards from the inline ``contractsAwardedJSON`` arrays."""
    recs = P.inline_award_records(pages.where(F.col("source") == "archsd")).where(
        F.col("record").isNotNull())
    r = F.col("record")
    df = recs.select("url", "fetched_at", r["tenderReference"].alias("tender_ref"),
                     r["awardDate"].alias("award_date"), r["contractorName"].alias("contractor_name"),
                     money.published_money(r["amount"]).cast("double").alias("contract_value"),
                     _ord("page_id", "pos").alias("_ord"))
    return _award_frame(df.where(~text.is_blank_or_dash("contractor_name")), "archsd", F.col("url"))


def supply_award_rows(lines: DataFrame) -> DataFrame:
    """Published supply-award CSV rows with ISO dates and strict amounts."""
    df = lines.where(_nonblank(F.col("contractors"))).select(
        text.utrim("tender_reference").alias("tender_ref"), "award_date",
        text.utrim("contractors").alias("contractor_name"),
        money.published_money("amount").cast("double").alias("contract_value"),
        F.col("file_name"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.struct(F.col("line_id")).alias("_ord"))
    df = _iso(df.withColumnRenamed("award_date", "raw_date"), "raw_date", "award_date")
    return _award_frame(df.where(F.col("contractor_name") != "-"), "gld", F.col("file_name"))


def contractor_rows(pages: DataFrame) -> DataFrame:
    """One row per named company and works category from the approved-contractor scripts."""
    return category_cells(pages).where(_nonblank(F.col("name_en")))


def category_cells(pages: DataFrame) -> DataFrame:
    """One row per non-empty category cell of every script record, named or not."""
    recs = P.script_records(pages.where(F.col("source") == "devb")).where(F.col("record").isNotNull())
    r = F.col("record")
    stack = F.array(*[F.struct(F.lit(k).alias("field"), F.lit(v).alias("category"),
                               r[k].alias("cell")) for k, v in CATEGORY_FIELDS])
    cells = recs.select("page_id", "pos", "url", "fetched_at", text.utrim(r["e_name"]).alias("name_en"),
                        F.coalesce(text.blank_to_null(r["c_name"]), text.blank_to_null(r["s_name"]))
                        .alias("name_zh"),
                        F.inline(stack))
    cells = cells.where(_nonblank(F.col("cell")) & (text.utrim("cell") != "-"))
    return cells.select(
        "name_en", "name_zh", "category", labels.group_code("cell").alias("group_code"),
        labels.contractor_status("cell").alias("status"), F.col("url").alias("source_url"),
        "fetched_at", "page_id", "pos", "field", F.col("cell").alias("raw"),
        _ord("page_id", "pos").alias("_ord"))


def decode_group_status(spark: SparkSession, root: str) -> DataFrame:
    """Group letter and status of every non-empty category cell of the contractor scripts."""
    return category_cells(P.web_pages(spark, root, ["devb"])).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "field", "raw", "group_code", "status")


# ---------------------------------------------------------------------------
# Inserts into the stores
# ---------------------------------------------------------------------------


def _award_applies() -> Column:
    return _nonblank(F.col("tender_ref")) | _nonblank(F.col("contractor_name"))


def _tender_applies() -> Column:
    return _nonblank(F.col("tender_ref")) & _nonblank(F.col("title_en"))


def insert_awards(store: DataFrame, rows: DataFrame, batch_ts) -> tuple[DataFrame, DataFrame]:
    batch = rows.withColumn("first_seen", _ts(batch_ts)).drop("fetched_at")
    return merge.insert_if_absent(store.select(*AWARD_COLUMNS), batch.select(*AWARD_COLUMNS[1:], "_ord"),
                                  AWARD_KEY, _award_applies())


def insert_tenders(store: DataFrame, rows: DataFrame, batch_ts) -> tuple[DataFrame, DataFrame]:
    batch = (rows.withColumn("first_seen", _ts(batch_ts)).withColumn("last_updated", _ts(batch_ts))
             .drop("fetched_at"))
    return merge.insert_if_absent(store.select(*TENDER_OUT), batch.select(*TENDER_OUT[1:], "_ord"),
                                  TENDER_KEY, _tender_applies())


def _load_awards(spark: SparkSession, root: str, rows: DataFrame, ts_source: DataFrame | None,
                 name: str, batch_ts=None) -> DataFrame:
    if batch_ts is None and ts_source is not None:
        batch_ts = batch_time(ts_source, "fetched_at")
    new_store, _ = insert_awards(tables.awards(spark, root), rows, batch_ts)
    return write_snapshot(new_store, snapshot_path(spark, f"award_store/{name}"))


def _load_tenders(spark: SparkSession, root: str, rows: DataFrame, ts_source: DataFrame,
                  name: str, batch_ts=None) -> DataFrame:
    if batch_ts is None:
        batch_ts = batch_time(ts_source, "fetched_at")
    store = tables.tenders(spark, root)
    new_store, _ = insert_tenders(store, rows, batch_ts)
    return write_snapshot(new_store, snapshot_path(spark, f"tender_store/{name}"))


def load_ha_tenders(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    pages = P.web_pages(spark, root, ["ha"])
    return _load_tenders(spark, root, ha_tender_rows(pages), pages, "ha_tenders", batch_ts)


def load_gazette_notices(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    pages = P.web_pages(spark, root, ["gld_egazette"])
    return _load_tenders(spark, root, gazette_rows(pages), pages, "gazette", batch_ts)


def load_rental_awards(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    pages = P.web_pages(spark, root, ["ha"])
    return _load_awards(spark, root, rental_rows(pages), pages, "rentals", batch_ts)


def load_positional_awards(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    pages = P.web_pages(spark, root, ["hyd"])
    return _load_awards(spark, root, positional_award_rows(pages), pages, "positional", batch_ts)


def load_listing_awards(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    pages = P.web_pages(spark, root, ["cedd"])
    awards, missing = listing_award_rows(pages)
    missing.groupBy().agg(F.count(F.lit(1)).alias("listing_rows_without_detail")).write.parquet(
        snapshot_path(spark, "reports/listing_without_detail"))
    return _load_awards(spark, root, awards, pages, "listing", batch_ts)


def load_inline_awards(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    pages = P.web_pages(spark, root, ["archsd"])
    return _load_awards(spark, root, inline_award_rows(pages), pages, "inline", batch_ts)


def load_supply_awards(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    lines = tables.read_table(spark, root, "supply_award_lines")
    if batch_ts is None:
        batch_ts = batch_time(tables.awards(spark, root, ["first_seen"]), "first_seen")
    return _load_awards(spark, root, supply_award_rows(lines), None, "supply", batch_ts)


# ---------------------------------------------------------------------------
# Upserts
# ---------------------------------------------------------------------------


def upsert_contractors(store: DataFrame, rows: DataFrame, ts_col: Column) -> DataFrame:
    """Upsert contractor rows on (trimmed name_en, category, group_code)."""
    s = store.withColumn("_name_key", text.utrim("name_en"))
    b = rows.withColumn("_name_key", text.utrim("name_en")).withColumn("_ts", ts_col)
    keys = ["_name_key", "category", "group_code"]
    update = {"name_zh": F.col("b.name_zh"), "status": F.col("b.status"),
              "source_url": F.col("b.source_url"), "last_updated": F.col("b._ts")}
    insert = {"name_en": F.col("b.name_en"), "name_zh": F.col("b.name_zh"),
              "category": F.col("b.category"), "group_code": F.col("b.group_code"),
              "status": F.col("b.status"), "source_url": F.col("b.source_url"),
              "first_seen": F.col("b._first"), "last_updated": F.col("b._ts"),
              "_name_key": F.col("b._name_key")}
    if "_first" not in b.columns:
        b = b.withColumn("_first", F.col("_ts"))
    out = merge.upsert(s, b, keys, update, insert)
    return out.drop("_name_key")


def load_contractor_scripts(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    pages = P.web_pages(spark, root, ["devb"])
    if batch_ts is None:
        batch_ts = batch_time(pages, "fetched_at")
    store = tables.read_table(spark, root, "contractor_store", tables.CONTRACTOR_COLUMNS)
    out = upsert_contractors(store, contractor_rows(pages), _ts(batch_ts))
    return write_snapshot(out, snapshot_path(spark, "contractor_store/scripts"))


def merge_tenders_by_url(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    """Upsert housing tenders on tender_url, refreshing status and closing date."""
    pages = P.web_pages(spark, root, ["ha"])
    if batch_ts is None:
        batch_ts = batch_time(pages, "fetched_at")
    ts = _ts(batch_ts)
    store = tables.tenders(spark, root).select(*TENDER_OUT)
    batch = ha_tender_rows(pages)
    update = {"status": F.col("b.status"), "closing_date": F.col("b.closing_date"), "last_updated": ts}
    insert = {c: F.col(f"b.{c}") for c in TENDER_OUT if c not in ("id", "first_seen", "last_updated")}
    insert.update({"first_seen": ts, "last_updated": ts})
    out = merge.upsert(store, batch, ["tender_url"], update, insert)
    stored = write_snapshot(out, snapshot_path(spark, "tender_store/by_url"))
    return stored.select("id", "source", "tender_ref", "title_en", "closing_date", "status",
                         "tender_url", "first_seen", "last_updated")


def upsert_awards_by_url(store: DataFrame, batch: DataFrame, ts: Column) -> DataFrame:
    """Upsert awards that have a page of their own on its URL: value, date and contractor are refreshed."""
    update = {"contract_value": F.col("b.contract_value"), "award_date": F.col("b.award_date"),
              "contractor_name": F.col("b.contractor_name")}
    insert = {c: F.col(f"b.{c}") for c in AWARD_COLUMNS if c not in ("id", "first_seen")}
    return merge.upsert(store, batch, ["source_url"], update, insert | {"first_seen": ts})


def merge_awards_by_url(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    """Bring the awards stored under their detail pages up to date with the landed pages.

    Only civil engineering awards have a page each. Awards of other sources share the URL of
    their list, which cannot tell them apart.
    """
    pages = P.web_pages(spark, root, ["cedd"])
    if batch_ts is None:
        batch_ts = batch_time(pages, "fetched_at")
    store = tables.read_table(spark, root, "award_page_store", AWARD_COLUMNS)
    out = upsert_awards_by_url(store, listing_award_rows(pages)[0], _ts(batch_ts))
    return write_snapshot(out, snapshot_path(spark, "award_page_store/by_url"))


def company_batch(records: DataFrame) -> DataFrame:
    """Registry records with a brn, one per brn: the largest (response_id, pos) wins."""
    return records.where(F.col("brn").isNotNull()).withColumn("_ord", F.struct("response_id", "pos"))


def upsert_companies(store: DataFrame, batch: DataFrame, ts: Column, first: Column | None = None) -> DataFrame:
    """Upsert on brn: names and address refresh when non-null, type and incorporation
    date fill only while NULL, a NULL never blanks a stored value."""
    update = {"english_name": F.coalesce(F.col("b.english_name"), F.col("s.english_name")),
              "chinese_name": F.coalesce(F.col("b.chinese_name"), F.col("s.chinese_name")),
              "registered_address": F.coalesce(F.col("b.registered_address"), F.col("s.registered_address")),
              "company_type": F.coalesce(F.col("s.company_type"), F.col("b.company_type")),
              "date_of_incorporation": F.coalesce(F.col("s.date_of_incorporation"),
                                                  F.col("b.date_of_incorporation")),
              "last_updated": ts}
    insert = {c: F.col(f"b.{c}") for c in ["brn", "english_name", "chinese_name", "registered_address",
                                            "company_type", "date_of_incorporation"]}
    insert.update({"source": F.lit("cr_api"), "first_seen": first if first is not None else ts,
                   "last_updated": ts})
    return merge.upsert(store, batch, ["brn"], update, insert, id_col=None)


def merge_companies(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    resp = responses(spark, root)
    if batch_ts is None:
        batch_ts = batch_time(resp, "fetched_at")
    store = tables.read_table(spark, root, "company_store", tables.COMPANY_COLUMNS)
    out = upsert_companies(store, company_batch(registry_records(resp)), _ts(batch_ts))
    return write_snapshot(out, snapshot_path(spark, "company_store/registry"))
