"""One full procurement load and the CSV export of the stored tables.

A cycle extracts every source's rows from the landed pages and award CSV lines,
merges them into the stored contractor, tender and award tables by key, links
unlinked awards to registry numbers (adding company rows), writes new snapshots of
every table, exports them as CSV and reports, per source, how many rows were newly
inserted (for contractors: how many rows the scripts yielded). The rows of each
source are written before they are merged, and each store is merged once, so a
lost executor repeats one source at most.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.plans import matching, procurement as PR
from costlake.session import snapshot_path, work_dir, write_snapshot
from costlake.sources import pages as P
from costlake.sources import sinks, tables
from costlake.sources.registry import registry_records, responses

LOG = logging.getLogger(__name__)

STORED = ["contractor_store", "tender_store", "award_store", "company_store"]
COLUMNS = {"contractor_store": tables.CONTRACTOR_COLUMNS, "tender_store": PR.TENDER_OUT,
           "award_store": tables.AWARD_COLUMNS, "company_store": tables.COMPANY_COLUMNS}


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    out = {}
    for name in STORED:
        df = tables.read_table(spark, root, name)
        out[name] = df.select(*[c for c in COLUMNS[name] if c in df.columns])
    return out


# The export report stated in SQL (DuckDB, tables registered as views): every stored
# table's row count and column count, which the files written must reproduce.
EXPORT_REPORT_SQL = """
SELECT 'contractor_store' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (DESCRIBE contractor_store))::INTEGER AS columns FROM contractor_store
UNION ALL SELECT 'tender_store', count(*), (SELECT count(*) FROM (DESCRIBE tender_store))::INTEGER FROM tender_store
UNION ALL SELECT 'award_store', count(*), (SELECT count(*) FROM (DESCRIBE award_store))::INTEGER FROM award_store
UNION ALL SELECT 'company_store', count(*), (SELECT count(*) FROM (DESCRIBE company_store))::INTEGER FROM company_store
"""


def export_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every stored table as CSV (header, fixed column order, blanks for nulls)."""
    stored = {n: tables.read_table(spark, root, n) for n in STORED}
    return sinks.export_tables(spark, stored)


@dataclass(frozen=True)
class Landed:
    """What a load may read. Tables are opened only when a load asks for them."""

    pages: Callable[[], DataFrame]
    lines: Callable[[], DataFrame]
    listing_awards: DataFrame | None = None  # instead of those that the pages give

    def of(self, source: str) -> DataFrame:
        return self.pages().where(F.col("source") == source)

    @cached_property
    def housing_rows(self) -> DataFrame:
        """The table rows of housing pages, which hold both tenders and awards."""
        return PR.housing_rows(self.of("ha"))

    def listed(self) -> DataFrame:
        return self.listing_awards if self.listing_awards is not None else PR.listing_award_rows(self.of("cedd"))[0]


@dataclass(frozen=True)
class Load:
    """One load: the group that selects it, the store it feeds, its rows' ``source`` and how they are read."""

    group: str
    store: str
    source: str
    rows: Callable[[Landed], DataFrame]


LOADS = {
    "devb_contractors": Load("devb", "contractor_store", "devb", lambda landed: PR.contractor_rows(landed.of("devb"))),
    "ha_tenders": Load("ha", "tender_store", "ha", lambda landed: PR.ha_tender_rows(landed.of("ha"), landed.housing_rows)),
    "ha_awards": Load("ha", "award_store", "ha", lambda landed: PR.rental_rows(landed.of("ha"), landed.housing_rows)),
    "gld_tenders": Load("gld", "tender_store", "gld_egazette", lambda landed: PR.gazette_rows(landed.of("gld_egazette"))),
    "archsd_awards": Load("works", "award_store", "archsd", lambda landed: PR.inline_award_rows(landed.of("archsd"))),
    "gld_csv_awards": Load("works", "award_store", "gld", lambda landed: PR.supply_award_rows(landed.lines())),
    "hyd_awards": Load("works", "award_store", "hyd", lambda landed: PR.positional_award_rows(landed.of("hyd"))),
    "cedd_awards": Load("works", "award_store", "cedd", Landed.listed),
}
#: Groups of loads that can be selected. The last one has no load of its own: it links awards to companies.
SOURCES = ["devb", "ha", "gld", "works", "cr_api"]


def read_loads(spark: SparkSession, landed: Landed, names: Iterable[str], keep_going: bool = False) -> dict[str, DataFrame]:
    """The rows of each load, written once and read back. With ``keep_going``, a load that fails is logged with
    its reason and left out."""
    rows = {}
    for name in names:
        try:
            found = LOADS[name].rows(landed)
            if "_ord" in found.columns and LOADS[name].store != "contractor_store":
                found = found.withColumn("_ord", F.array(*[F.col(f"_ord.{c}").cast("bigint") for c in found.schema["_ord"].dataType.names]))
            rows[name] = write_snapshot(found, snapshot_path(spark, f"loads/{name}"))
        except Exception as error:
            if not keep_going:
                raise
            LOG.warning("load %s failed and counts 0 rows: %s", name, error)
    return rows


def merge_loads(stores: dict[str, DataFrame], rows: dict[str, DataFrame], batch_ts) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """(new stores, rows per load) after merging the rows of all loads, once for each store.

    Tender and award keys hold the source, so no load meets the rows of another one. Contractors count
    all rows read, tenders and awards those newly inserted.
    """
    stores, counts = dict(stores), {}
    if (contractors := rows.get("devb_contractors")) is not None:
        counts["devb_contractors"] = contractors.count()
        stores["contractor_store"] = PR.upsert_contractors(stores["contractor_store"], contractors, F.lit(batch_ts).cast("timestamp_ntz")).checkpoint()
    for store, insert in (("tender_store", PR.insert_tenders), ("award_store", PR.insert_awards)):
        loaded = {name: df for name, df in rows.items() if LOADS[name].store == store}
        if loaded:
            new = insert(stores[store], reduce(DataFrame.unionByName, loaded.values()), batch_ts)[1].checkpoint()
            inserted = dict(new.groupBy("source").count().collect())  # one row per load at most
            counts |= {name: inserted.get(LOADS[name].source, 0) for name in loaded}
            stores[store] = stores[store].select(*new.columns).unionByName(new)
    return stores, counts


def link_companies(stores: dict[str, DataFrame], resp: DataFrame) -> tuple[dict[str, DataFrame], int]:
    """(new stores, awards newly linked): all unlinked awards, old and new, look for their company."""
    awards = stores["award_store"]
    links = matching.award_links(awards, matching.registry_link_keys_of(resp))
    linked = matching.link(awards, links).select(*tables.AWARD_COLUMNS).checkpoint()
    numbers = [df.agg(F.count("contractor_brn")).first()[0] for df in (awards, linked)]
    return stores | {"award_store": linked}, numbers[1] - numbers[0]


def add_companies(stores: dict[str, DataFrame], resp: DataFrame, batch_ts) -> tuple[dict[str, DataFrame], int]:
    """(new stores, companies added): a company row for each linked number without one."""
    ts = F.lit(batch_ts).cast("timestamp_ntz")
    companies = stores["company_store"].select(*tables.COMPANY_COLUMNS)
    added = matching.hydrate(stores["award_store"], companies, registry_records(resp)).select(
        *matching.COMPANY_OUT, ts.alias("first_seen"), ts.alias("last_updated")).checkpoint()
    return stores | {"company_store": companies.unionByName(added)}, added.count()


def run_cycle(spark: SparkSession, pages: DataFrame, lines: DataFrame, resp: DataFrame,
              stores: dict[str, DataFrame], batch_ts,
              listing_awards: DataFrame | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """(new stores, per-source report) for one batch of pages, CSV lines and responses.

    ``listing_awards`` replaces the awards that listings and detail pages of this batch give.
    """
    work_dir(spark)
    landed = Landed(lambda: pages, lambda: lines, listing_awards)
    stores, counts = merge_loads(stores, read_loads(spark, landed, LOADS), batch_ts)
    stores, _ = link_companies(stores, resp)
    stores, added = add_companies(stores, resp, batch_ts)
    inserted = Counter({"companies": added})
    for name, rows in counts.items():
        inserted[LOADS[name].source] += rows
    return stores, spark.createDataFrame(list(inserted.items()), "source string, inserted bigint")


def load_report(spark: SparkSession, root: str, sources: Iterable[str] = SOURCES, batch_ts=None) -> DataFrame:
    """Load the selected sources, write new snapshots of all stores, and report what was loaded and what they hold.

    A load that fails is logged with its reason and counts 0; the others still run. Rows of kind ``source`` count
    what each load brought (for contractors: what was read) and the awards newly linked to companies. Rows of kind
    ``table`` count the stores afterwards.
    """
    sources = set(sources)
    if unknown := sources - set(SOURCES):
        raise ValueError(f"unknown sources: {sorted(unknown)}; known: {SOURCES}")
    work_dir(spark)
    landed = Landed(lambda: P.web_pages(spark, root), lambda: tables.read_table(spark, root, "supply_award_lines"))
    stores = stored_tables(spark, root)
    if batch_ts is None:
        batch_ts = PR.batch_time(stores["award_store"], "first_seen")
    chosen = [name for name, load in LOADS.items() if load.group in sources]
    stores, counts = merge_loads(stores, read_loads(spark, landed, chosen, keep_going=True), batch_ts)
    report = [("source", name, counts.get(name, 0)) for name in chosen]

    linking = bool(sources & {"cr_api", "ha", "works"})
    linked = 0
    try:
        if linking:
            stores, linked = link_companies(stores, responses(spark, root))
        stores, _ = add_companies(stores, responses(spark, root), batch_ts)
    except Exception as error:
        LOG.warning("linking awards to companies failed: %s", error)
    if linking:
        report.append(("source", "cross_ref_linked", linked))
    for store, name in (("contractor_store", "devb_contractors"), ("tender_store", "tenders"), ("award_store", "awards"), ("company_store", "companies")):
        report.append(("table", name, write_snapshot(stores[store], snapshot_path(spark, f"{store}/load_report")).count()))
    return write_snapshot(spark.createDataFrame(report, "kind string, name string, rows bigint"), snapshot_path(spark, "reports/load_report"))


def procurement_cycle(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    """One full load: pages into the stores, company links, new snapshots, CSV export,
    and the per-source count of newly inserted rows."""
    pages = P.web_pages(spark, root)
    if batch_ts is None:
        batch_ts = PR.batch_time(pages, "fetched_at")
    lines = tables.read_table(spark, root, "supply_award_lines")
    new_stores, report = run_cycle(spark, pages, lines, responses(spark, root),
                                   stored_tables(spark, root), batch_ts)
    written = {name: write_snapshot(df, snapshot_path(spark, f"{name}/cycle"))
               for name, df in new_stores.items()}
    sinks.export_tables(spark, written)
    return write_snapshot(report, snapshot_path(spark, "reports/procurement_cycle"))
