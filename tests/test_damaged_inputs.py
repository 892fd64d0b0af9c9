"""Landed files that are damaged or unusual, all made up here, give their rows or one reject."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from costlake.functions.money import strict_money
from costlake.functions.text import labelled_value, text_lines
from costlake.sources.decoders import Unreadable, csv_rows, xlsx_rows, xml_items, zip_members
from costlake.sources.registry import registry_records


def damaged_zip(name: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(name, "<worksheet/>" * 500)
    data = bytearray(out.getvalue())
    data[40 + len(name):60 + len(name)] = b"\xff" * 20
    return bytes(data)


def test_long_cell_and_stray_quote_keep_the_file():
    assert csv_rows(b"a,b\n" + b"x" * 200_000 + b",1\n")[0] == [["a", "b"], ["x" * 200_000, "1"]]
    assert csv_rows(b'a,b\nsteel "bar" 5mm,2\n')[0][1] == ['steel "bar" 5mm', "2"]


def test_damaged_archives_are_unreadable():
    with pytest.raises(Unreadable):
        zip_members(damaged_zip("a.csv"))
    with pytest.raises(Unreadable):
        xlsx_rows(damaged_zip("xl/worksheets/sheet1.xml"))


def test_xml_in_its_declared_encoding():
    text = '<?xml version="1.0" encoding="{}"?><r><item><N>水泥</N></item></r>'
    assert xml_items(text.format("Big5").encode("big5")) == [{"N": "水泥"}]
    with pytest.raises(Unreadable):
        xml_items(text.format("no-such-code").encode())


def test_amount_too_large_is_null(spark):
    rows = spark.createDataFrame([("9" * 25,), ("HK$1,200.505",)], "a string").select(strict_money("a").alias("v")).collect()
    assert [None if r["v"] is None else str(r["v"]) for r in rows] == [None, "1200.50"]


def test_registry_body_may_start_with_a_line_break(spark):
    resp = spark.createDataFrame([(1, "q", "\n [{\"Brn\": \"12345678\"}]")], "response_id long, query string, body string")
    assert registry_records(resp.withColumn("fetched_at", F.current_timestamp())).count() == 1


def test_labelled_values(spark):
    page = "<p>Contractor : A &amp; B Ltd.</p><b>Awarded Sum (million)</b> :<i> HK$ 1.5</i><p>Note</p>"
    lines = text_lines(F.lit(page))
    got = spark.range(1).select(*[labelled_value(lines, label) for label in ("Contractor", "Awarded Sum (million)", "Date")]).first()
    assert tuple(got) == ("A & B Ltd.", "HK$ 1.5", None)
