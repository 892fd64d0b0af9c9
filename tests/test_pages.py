"""Page extraction on small made-up pages (names, references and amounts below are
invented for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from costlake.plans import procurement
from costlake.session import work_dir
from costlake.sources import pages as P
from costlake.sources import registry

TS = dt.datetime(2026, 1, 5, 9, 0, 0)


def _pages(spark, rows):
    return spark.createDataFrame([(i, url, src, TS, body) for i, (url, src, body) in enumerate(rows, 1)],
                                 "page_id bigint, url string, source string, fetched_at timestamp_ntz, body string")


def test_html_rows_cells_links_and_unclosed_tags(spark):
    body = ("<table><tr><th>Ref</th><th>Title</th></tr>"
            "<tr><td> T/1 </td><td>Road <b>works</b><br/>phase&nbsp;2</td><td><a href='d.html'>x</a></td>"
            "<tr><td></td><td> </td></tr>"
            "<tr><td>T/2<td>Unclosed &amp; more</table>"
            "<table><tr><td>second</td></tr></table>")
    rows = P.html_rows(_pages(spark, [("https://p.example.org/a/", "ha", body)]), sep=" ", keep_empty=False)
    got = sorted((r.table_idx, r.row_idx, list(r.cells), r.href) for r in rows.collect())
    assert got[0] == (0, 0, ["Ref", "Title"], None)
    assert got[1] == (0, 1, ["T/1", "Road works phase\xa02", "x"], "d.html")
    # The all-empty row (index 2) is dropped; numbering is kept.
    assert got[2] == (0, 3, ["T/2", "Unclosed & more"], None)
    assert got[3] == (1, 0, ["second"], None)


def test_script_records_tolerate_bare_keys_and_broken_objects(spark):
    body = ('var a = [{"x": "1"}];\nvar list = [{e_name: "Acme Ltd", e_buildings: "<b>B</b> (Suspended)",'
            ' c_name: "甲"}, {e_name: "Broken\u0000 {", }, {"e_name": "Zed Co", "e_road": "CP",},];')
    recs = P.script_records(_pages(spark, [("https://procure.example.org/devb/list_contractor_1.js", "devb", body)]))
    got = {r.pos: r.record for r in recs.collect()}
    assert got[0]["e_name"] == "Acme Ltd" and got[0]["c_name"] == "甲"
    assert got[2] == {"e_name": "Zed Co", "e_road": "CP"}
    rows = procurement.contractor_rows(_pages(spark, [("u", "devb", body)]))
    decoded = {(r.name_en, r.category, r.group_code, r.status) for r in rows.collect()}
    assert ("Acme Ltd", "Buildings", "B", "suspended") in decoded
    assert ("Zed Co", "Roads & Drainage", "C", "active") in decoded


def test_inline_awards_read_object_by_object(spark):
    body = ('<script>var contractsAwardedJSON = [{tenderReference: "AR/1", awardDate: "7-Mar-25", '
            'contractorName: "Acme \\"Build\\" Ltd", amount: "HK$1,200.50"}, '
            '{tenderReference: "AR/2", contractorName: "Zed Ltd"}];</script>')
    rows = procurement.inline_award_rows(_pages(spark, [("https://a.example.org/aw", "archsd", body)]))
    got = sorted((r.tender_ref, r.award_date, r.contractor_name, r.contract_value) for r in rows.collect())
    assert got == [("AR/1", "7-Mar-25", 'Acme "Build" Ltd', 1200.5), ("AR/2", None, "Zed Ltd", None)]


def test_cells_around_a_nested_table(spark):
    body = ("<table><tr><td>a</td><td>b<table><tr><td>in</td><td><a href='n.html'>ner</a></td></tr></table>c</td><td>d</td></tr>"
            "<tr><td>next</td></tr></table>")
    rows = P.html_rows(_pages(spark, [("https://p.example.org/n", "ha", body)]), sep=" ", keep_empty=False)
    assert sorted((r.table_idx, r.row_idx, list(r.cells), r.href) for r in rows.collect()) == [
        (0, 0, ["a", "b in ner c", "d"], "n.html"), (0, 1, ["next"], None), (1, 0, ["in", "ner"], "n.html")]


def test_rows_behind_unknown_marked_sections(spark):
    # Made up: sections with an unknown name, with none, and never closed.
    body = ("<table><tr><td>a</td></tr><![foo[ x ]]><tr><td>b</td></tr>\n<![ if !x]><tr><td>c<![endif]></td></tr>"
            "<![><tr><td>d</td></tr></table><![bar[")
    rows = P.html_rows(_pages(spark, [("https://p.example.org/s", "ha", body)])).collect()
    assert sorted((r.row_idx, list(r.cells), r.raw_html[:8]) for r in rows) == [(i, [c], "<tr><td>") for i, c in enumerate("abcd")]


def test_pages_that_fail_are_rejected_with_a_reason(spark, monkeypatch):
    def failing(batches):  # made up: the parser breaks at comments
        from unittest import mock
        from costlake.sources import html_rows, pages
        with mock.patch.object(html_rows._RowParser, "handle_comment", None):
            yield from pages._rows_fn(" ")(batches)

    monkeypatch.setattr(P, "_rows_fn", lambda sep: failing)
    pages = _pages(spark, [("https://p.example.org/broken", "ha", "<table><tr><td>a</td></tr><!--x--><tr><td>b</td></tr></table>"),
                           ("https://p.example.org/whole", "ha", "<table><tr><td>c</td></tr></table>")])
    assert sorted(list(r.cells) for r in P.html_rows(pages).collect()) == [["a"], ["c"]]
    rejects = spark.read.parquet(f"{work_dir(spark)}/rejects/web_pages/*").collect()
    assert [(r.page_id, r.url, "TypeError" in r.reason) for r in rejects] == [(1, "https://p.example.org/broken", True)]


def test_header_of_a_table_is_found_in_one_pass(spark):
    # Made-up rows: a row without a keyword, a field named twice, keywords below the header, a page landed twice, and none with an id.
    table = [["Notice", None], ["\xa0Reference ", "Title", "Ref", "Closing"], ["T/1", "Title deeds", "x", "Issue"]]
    rows = spark.createDataFrame([(page, 0, i, cells) for page in (1, 1, None) for i, cells in enumerate(table)] + [(2, 0, 0, ["a", ""]), (3, 1, 0, []), (3, 2, 4, None)],
                                 "page_id long, table_idx int, row_idx int, cells array<string>")
    found = procurement.map_columns(rows, procurement.TENDER_RULES)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 1, {"tender_ref": 2, "title_en": 1, "closing_date": 3})]
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()  # the cells are not searched again


def test_awards_with_a_page_of_their_own_are_refreshed(spark):
    listing = ("<table><tr><th>Contract</th><th>Title</th><th>Date</th></tr>"
               "<tr><td><a href='https://c.example.org/1'>Contract No.: CV/1</a></td><td>Road</td><td>7-Mar-25</td></tr>"
               "<tr><td><a href='https://c.example.org/2'>Contract No.: CV/2</a></td><td>Pier</td><td>8-Mar-25</td></tr></table>")
    detail = "<p>Contractor : {}</p><p>Awarded Sum (million) : HK$ {}</p>"
    pages = _pages(spark, [("https://c.example.org/list", "cedd", listing),
                           ("https://c.example.org/1", "cedd", detail.format("Acme Ltd", "1.5")),
                           ("https://c.example.org/2", "cedd", detail.format("Zed Ltd", "2"))])
    store = spark.createDataFrame(
        [(i, "CV/0", "2020-01-01", "Old Ltd", None, 9.0, "HKD", "cedd", f"https://c.example.org/{u}", TS) for i, u in ((4, 1), (5, 9))],
        "id long, tender_ref string, award_date string, contractor_name string, contractor_brn string, contract_value double, "
        "contract_value_currency string, source string, source_url string, first_seen timestamp_ntz")
    out = procurement.upsert_awards_by_url(store, procurement.listing_award_rows(pages)[0], F.lit(TS).cast("timestamp_ntz"))
    got = sorted((r.source_url[-1], r.tender_ref, r.award_date, r.contractor_name, r.contract_value) for r in out.collect())
    assert got == [("1", "CV/0", "2025-03-07", "Acme Ltd", 1.5e6), ("2", "CV/2", "2025-03-08", "Zed Ltd", 2e6),
                   ("9", "CV/0", "2020-01-01", "Old Ltd", 9.0)]


def test_contractor_of_a_detail_page(spark):
    # Made-up pages: a value behind its label, on the next line or in a cell of its own, entities, and empty labels.
    bodies = {"<p>Contractor : Acme&nbsp;&amp; Sons&#039; Ltd </p><p>Awarded Sum (million) : HK$ 1,001.5</p>": ("Acme\xa0& Sons' Ltd", 1001.5e6),
              "<td>Contractor :</td><td>Zed Ltd</td><td>Awarded Sum (million) :</td><td>HK$ 2</td>": ("Zed Ltd", 2e6),
              "<td>Contractor</td><td>: Why Ltd</td>": ("Why Ltd", None),
              "<p>Contractor : </p><p>Awarded Sum (million) : HK$ 773.40</p>": (None, 773.4e6),
              "<td>Contractor</td><td>:</td><td>Awarded Sum (million)</td><td>: HK$ 3</td>": (None, 3e6),
              "<p>Contractor :</p>": (None, None)}
    pages = _pages(spark, [(f"https://c.example.org/{i}", "cedd", body) for i, body in enumerate(bodies)])
    got = {int(r.detail_url[-1]): (r.contractor_name, r.contract_value) for r in procurement.detail_rows(pages).collect()}
    assert got == dict(enumerate(bodies.values()))


def test_amounts_with_inner_spaces_are_not_numbers(spark):
    amounts = {"HK$1,200.50": 1200.5, " $ 3 ": 3.0, "1 200": None, "Not applicable": None, None: None}
    lines = spark.createDataFrame([(i, "f.csv", "R/1", None, f"Firm {i}", a, "7-Mar-25") for i, a in enumerate(amounts)],
                                  "line_id long, file_name string, tender_reference string, particulars string, contractors string, amount string, award_date string")
    got = {r.contractor_name: r.contract_value for r in procurement.supply_award_rows(lines).collect()}
    assert got == {f"Firm {i}": value for i, value in enumerate(amounts.values())}


def test_registry_bodies_must_be_json_to_their_end(spark):
    record = '{"Brn": "1"}'  # made up
    good = [f"[{record}]", f' {{"data": [{record}]}} \n', f'{{"results": [{record}]}}']
    bad = [f"[{record}] oops", f"[{record}], 2", f"[{record}] [2", f'[{record}], "b": 1', f"[{record}", "[{'Brn': '1'}]", "", None, '{"other": 1}', f"[{record}]}} {{"]
    responses = spark.createDataFrame([(i, TS, b) for i, b in enumerate(good + bad)], "response_id long, fetched_at timestamp_ntz, body string")
    assert sorted(r.response_id for r in registry.registry_records(responses).collect()) == [0, 1, 2]
    assert sorted(r.response_id for r in registry.registry_rejects(responses).collect()) == list(range(3, 3 + len(bad)))
