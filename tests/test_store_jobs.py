"""The load report, unique store keys, company history and cost index on small rows made up here."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from costlake.plans import cost_index, cycle, history, store_keys
from helpers import rows_of

DAY = [dt.datetime(2024, 1, d) for d in range(1, 32)]


@pytest.fixture
def without_lines(sf_small, tmp_path) -> str:
    """All tables but the published award lines."""
    for name in os.listdir(sf_small):
        if not name.startswith("supply_award_lines"):
            shutil.copyfile(os.path.join(sf_small, name), tmp_path / name)
    return str(tmp_path)


def test_one_failing_source_leaves_the_others(spark, sf_small, without_lines, caplog):
    whole = {(r.kind, r.name): r.rows for r in cycle.load_report(spark, sf_small).collect()}
    broken = {(r.kind, r.name): r.rows for r in cycle.load_report(spark, without_lines).collect()}
    assert {name for kind, name in whole if kind == "source"} == {*cycle.LOADS, "cross_ref_linked"}
    lines = whole[("source", "gld_csv_awards")]
    assert lines > 0 and broken[("source", "gld_csv_awards")] == 0
    assert "gld_csv_awards failed" in caplog.text
    assert broken[("table", "awards")] == whole[("table", "awards")] - lines
    apart = {("source", "gld_csv_awards"), ("source", "cross_ref_linked"), ("table", "awards"), ("table", "companies")}
    assert {k: v for k, v in whole.items() if k not in apart} == {k: v for k, v in broken.items() if k not in apart}


def test_loads_count_what_each_load_inserts_alone(spark, sf_small):
    from costlake.plans import procurement as PR
    from costlake.sources import tables
    got = {r.name: r.rows for r in cycle.load_report(spark, sf_small, ["ha", "gld", "works"]).where("kind = 'source'").collect()}
    awards, tenders = (tables.read_table(spark, sf_small, t).count() for t in ("award_store", "tender_store"))
    assert "devb_contractors" not in got
    assert got["ha_tenders"] == PR.load_ha_tenders(spark, sf_small).count() - tenders
    assert got["gld_tenders"] == PR.load_gazette_notices(spark, sf_small).count() - tenders
    for name, load in {"ha_awards": PR.load_rental_awards, "hyd_awards": PR.load_positional_awards, "cedd_awards": PR.load_listing_awards,
                       "archsd_awards": PR.load_inline_awards, "gld_csv_awards": PR.load_supply_awards}.items():
        assert got[name] == load(spark, sf_small).count() - awards


def test_housing_pages_are_parsed_once_for_tenders_and_awards(spark, sf_small, monkeypatch):
    parse, parsed = cycle.P.html_rows, []
    monkeypatch.setattr(cycle.P, "html_rows", lambda *args, **options: parsed.append(args) or parse(*args, **options))
    landed = cycle.Landed(lambda: cycle.P.web_pages(spark, sf_small), lambda: None)
    rows = cycle.read_loads(spark, landed, ["ha_tenders", "ha_awards"])
    assert len(parsed) == 1 and all(df.count() > 0 for df in rows.values())


def test_unknown_sources_are_refused(spark, sf_small):
    with pytest.raises(ValueError, match="nowhere"):
        cycle.load_report(spark, sf_small, ["nowhere"])


def test_surplus_rows_leave_once(spark):
    rows = [(5, "ha", "T1", "Firm", None, 1.0), (2, "ha", "T1", "Firm", "", 1.0), (9, "ha", "T1", "Firm", None, 2.0), (1, "ha", "T1", "firm", None, 1.0),
            (3, "ha", None, "-", None, None), (4, "ha", "", "-", "", None), (6, "ha", "", None, None, 1.0), (7, "ha", None, "", None, 1.0), (5, "ha", "T1", "Firm", None, 1.0)]
    store = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)],
                                  "id long, source string, tender_ref string, contractor_name string, award_date string, contract_value double, _ord int")
    _, key, counts = store_keys.STORE_KEYS["awards"]
    stay, surplus = store_keys.split_by_key(store, key, counts)
    assert sorted((r.id, r.kept_id, r.differs) for r in surplus.collect()) == [(4, 3, False), (5, 2, False), (5, 2, False), (9, 2, True)]
    assert sorted(r.id for r in stay.collect()) == [1, 2, 3, 6, 7]
    assert store_keys.split_by_key(stay.withColumn("_ord", F.lit(0)), key, counts)[1].count() == 0


def test_history_of_a_company(spark):
    # Response, day, position, name, address: the name returns to an old value, one day brings two records, nulls change nothing.
    records = [(1, 1, 0, "A", None), (2, 3, 0, "B", "x"), (3, 5, 0, None, "x"), (4, 7, 0, "A", "y"), (4, 7, 1, None, "z"), (5, 9, 0, "A", "z"), (6, 2, 0, "A", None)]
    df = spark.createDataFrame([("1", r, DAY[d], p, n, None, a, None, None) for r, d, p, n, a in records] + [(None, 7, DAY[1], 0, *[None] * 5), ("2", 8, DAY[1], 0, *[None] * 5)],
                               "brn string, response_id long, fetched_at timestamp_ntz, pos int, " + ", ".join(f"{f} string" for f in history.FACTS))
    want = [("1", 1, "A", None, DAY[1], DAY[3]), ("1", 2, "B", "x", DAY[3], DAY[7]), ("1", 3, "A", "z", DAY[7], None), ("2", 1, None, None, DAY[1], None)]
    for order in ("response_id", "fetched_at", "pos"):
        got = history.company_periods(df.orderBy(F.desc(order)))
        assert sorted((r.brn, r.version, r.english_name, r.registered_address, r.valid_from, r.valid_to) for r in got.collect()) == want


PRICES = [("2024-01", "Sand", "t", "a", 10.0), ("2024-03", "Sand", "t", "a", 30.0), ("2024-03", "Sand", "t", "b", 10.0),  # the later file counts: mean 10
          ("2024-04", "Sand", "t", "a", 20.0), ("2024-04", "Steel", None, "a", 5.0), ("2024-13", "Sand", "t", "a", 99.0), ("2024-05", "Sand", "t", "a", 0.0),
          ("2024-10", "Sand", "t", "a", 40.0), ("2024-10", "Steel", "", "a", 5.0), ("2025-01", "Glass", "m2", "a", 7.0)]


def test_material_cost_index_of_a_worked_example(spark):
    # Sand doubles; then, after a quarter without prices, doubles again while steel stays; then nothing is comparable.
    tender = spark.createDataFrame([(2024, "Q1", 50.0, None), (2024, "Q2", 55.0, 8.0), (2024, "Q4", 0.0, 9.0)], "year int, quarter string, rlb double, asd double")
    want = [(2024, "Q1", 1, 100.0, 100.0, None), (2024, "Q2", 2, 200.0, 110.0, None), (2024, "Q4", 2, 282.842712, None, None), (2025, "Q1", 1, 282.842712, None, None)]
    for factor in (1, 2):
        prices = spark.createDataFrame([(*p[:4], p[4] * factor) for p in PRICES], "period string, indicator string, unit string, source_file string, value double")
        got = cost_index.beside_tender_prices(cost_index.chained_index(cost_index.quarterly_prices(prices)), tender)
        assert sorted(rows_of(got).elements(), key=lambda r: r[:2]) == want


def test_cost_index_reads_grids_and_xml(spark, sf_small):
    prices = cost_index.published_prices(cost_index.FS.all_files(spark, sf_small))
    assert {s.rsplit(".", 1)[-1].lower() for (s,) in prices.select("source_file").distinct().collect()} >= {"csv", "xml"}
    index = cost_index.build_material_cost_index(spark, sf_small).collect()
    first = min(index, key=lambda r: (r.year, r.quarter))
    assert first.material_index == 100 and first.rlb_index == 100 and all(r.material_index > 0 for r in index)
