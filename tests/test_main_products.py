"""Grid steps, cost table and ledger on small rows made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from costlake.operators import grids
from costlake.plans import ledger, observations
from costlake.sources import tables
from helpers import rows_of

GRID = "file_id string, path string, row_idx int, cells array<string>"


def _grid(spark, files: dict[str, list[list]]):
    return spark.createDataFrame([(name, f"/landed/{name}.csv", i, cells) for name, rows in files.items()
                                  for i, cells in enumerate(rows)], GRID)


WAGES = [[None] * 4,
         ["Table 1", None, None, None],
         ["Period", "Wage index", None, None],  # a merged header over two columns
         [None, "Carpenter", None, "Mason (%)"],
         ["2024-01", "1,200", None, "30"],
         ["2024-02", "-", None, "31.5"],
         ["Total", "1", None, "2"]]  # no period
PRICES = [["Wholesale prices", None, None],
          ["January 2024", None, None],
          ["Materials", "Unit", "Price (HK$)"],
          ["Sand *", "tonne", "1,000.5"],
          ["Notes", None, None],
          ["Glass", None, "7"]]


def test_a_table_with_merged_headers(spark):
    pruned = grids.prune_empty(_grid(spark, {"wages": WAGES})).cache()
    assert sorted((r.row_idx, r.cells) for r in pruned.collect()) == [
        (i, [c for j, c in enumerate(row) if j != 2]) for i, row in enumerate(WAGES[1:])]
    header = grids.detect_header(pruned)
    assert rows_of(header) == {("wages", (1, 2), 3): 1}
    columns = grids.flatten_headers(pruned, header)
    assert sorted(rows_of(columns)) == [("wages", 0, "Period", "period"), ("wages", 1, "Wage index_Carpenter", "wage_index_carpenter"),
                                        ("wages", 2, "Wage index_Mason (%)", "wage_index_mason_pct")]
    got = grids.melt_tables(pruned, header, columns).select("period", "period_type", "category", "indicator", "value", "unit", "source_file")
    mason = ("labor_cost_index", "Wage index_Mason (%)")
    first = got.where("indicator like '%Carpenter'").select("period", "value", "category").collect()
    assert [tuple(r) for r in first] == [("2024-01", 1200.0, "labor_cost_index")]
    assert sorted(rows_of(got.where("indicator like '%Mason%'"))) == [
        ("2024-01", "monthly", *mason, 30.0, "%", "wages.csv"), ("2024-02", "monthly", *mason, 31.5, "%", "wages.csv")]
    assert got.count() == 3


def test_a_price_list_is_read_by_its_own_layout(spark):
    pruned = grids.prune_empty(_grid(spark, {"prices": PRICES, "wages": WAGES})).cache()
    header = grids.locate_price_header(pruned)
    assert rows_of(header) == {("prices", 2, 0, 1, 2): 1}
    period = grids.extract_title_period(pruned, header)
    assert rows_of(period) == {("prices", "2024-01", "monthly"): 1}
    rows = grids.extract_price_rows(pruned, header, period)
    assert sorted(rows_of(rows.select("row_idx", "period", "indicator", "value", "unit", "source_file"))) == [
        (3, "2024-01", "Sand", 1000.5, "tonne", "prices.csv"), (5, "2024-01", "Glass", 7.0, None, "prices.csv")]
    assert {r.file_id for r in grids.generic_observations(pruned, rows).select("file_id").collect()} == {"wages"}


def test_grids_are_prepared_once_for_all_their_steps(spark):
    # Made-up files: one landed twice, a damaged one, an empty one, and one without an id.
    lines = {name: "\n".join(",".join('"' + (c or "") + '"' for c in row) for row in rows).encode() for name, rows in (("wages", WAGES), ("prices", PRICES))}
    files = spark.createDataFrame([(1, "/landed/wages.csv", lines["wages"]), (1, "/landed/wages.csv", lines["wages"]), (2, "/landed/prices.csv", lines["prices"]),
                                   (3, "/landed/broken.xlsx", b"PK"), (4, "/landed/empty.csv", b""), (None, "/landed/wages.csv", lines["wages"])],
                                  "file_id long, path string, content binary")
    found = observations.grid_observations(files)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan  # no step decodes the files again
    assert "Window" not in plan  # or numbers their rows again
    assert rows_of(found.select("period", "indicator", "value", "source_file")) == {
        ("2024-01", "Carpenter", 1200.0, "wages.csv"): 2, ("2024-01", "Mason (%)", 30.0, "wages.csv"): 2, ("2024-02", "Mason (%)", 31.5, "wages.csv"): 2,
        ("2024-01", "Sand", 1000.5, "prices.csv"): 1, ("2024-01", "Glass", 7.0, "prices.csv"): 1}


def test_prices_of_a_month_and_their_changes(spark):
    rows = spark.createDataFrame([("2024-01", "Sand", "t", "a.csv", 10.0), ("2024-01", "Sand", "t", "b.csv", 8.0), ("2024-01", "Glass", None, "a.csv", 7.0),
                                  ("2024-03", "Sand", "t", "a.csv", 12.0)], "period string, indicator string, unit string, source_file string, value double")
    got = {r.period: r.prices for r in observations.pivot(observations.price_series(rows)).collect()}
    assert got == {"2024-01": {"Sand (t)": 8.0, "Glass ()": 7.0}, "2024-03": {"Sand (t)": 12.0}}


def _stores(spark, root):
    """Awards and tenders in the layout of the stored tables."""
    award = dict(source="works", tender_ref="T1", contractor_name="Acme Build", award_date="2024-02-10", contract_value=5.0)
    awards = [award | {"id": 1}, award | {"id": 2, "award_date": "-"}, award | {"id": 3, "contractor_name": "Acme / Bolt"},
              award | {"id": 4, "contract_value": None}, award | {"id": 5, "award_date": "2024-05-01", "contract_value_currency": "USD"},
              award | {"id": 6, "contractor_name": "Acme /"}, award | {"id": 7, "contractor_name": " "}]
    tenders = [dict(id=1, source="housing", tender_ref=" ", title_en="New school", publication_date="2024-02-10"),
               dict(id=2, source="housing", tender_ref="T9", closing_date="2023-11-30", status="closed"), dict(id=3, source="housing", tender_ref="T8")]
    return (spark.createDataFrame(awards, tables.awards(spark, root).schema), spark.createDataFrame(tenders, tables.tenders(spark, root).schema))
