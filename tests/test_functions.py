"""Column functions on small hand-made rows, including odd ones (company names,
dates and amounts below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from costlake.functions import dates, money, names


def _one_col(spark, values, fn, name="x"):
    df = spark.createDataFrame([(v,) for v in values], f"{name} string")
    return [r[0] for r in df.select(fn(F.col(name))).collect()]


def test_dates_every_spelling(spark):
    raw = ["14 Aug2026", "7-Mar-69", "7-Mar-70", "03/04/2026", "August 2026", "2026-02-28",
           "31 Feb2026", "2026-13-01", "10:00 am28 Aug2026", "  14<br/>Aug 2026 ", None, "-", ""]
    got = _one_col(spark, raw, dates.parse_date)
    assert got == [dt.date(2026, 8, 14), dt.date(2069, 3, 7), dt.date(1970, 3, 7), dt.date(2026, 4, 3),
                   dt.date(2026, 8, 1), dt.date(2026, 2, 28), None, None, None, dt.date(2026, 8, 14),
                   None, None, None]


def test_dates_lenient_drops_time_prefix(spark):
    got = _one_col(spark, ["10:00 am28 Aug2026"], lambda c: dates.parse_date(c, lenient=True))
    assert got == [dt.date(2026, 8, 28)]


def test_date_status(spark):
    df = spark.createDataFrame([("14 Aug2026",), (None,), ("-",), ("31 Feb2026",)], "x string")
    out = [r[0] for r in df.select(dates.date_status("x", dates.parse_date("x"))).collect()]
    assert out == ["ok", "blank", "blank", "invalid"]


def test_calendar_keys_accept_year_month_prefix(spark):
    df = spark.createDataFrame([(1, "10 Jul2026"), (2, "2026/07 extra"), (3, "2026-13-01")], "id int, d string")
    got = {r["id"]: (r["year"], r["period"], r["quarter"], r["label"])
           for r in dates.with_calendar(df, "d").collect()}
    assert got[1] == (2026, "2026-07", "Q3", "2026 Q3")
    assert got[2] == (2026, "2026-07", "Q3", "2026 Q3")
    assert got[3] == (None, None, None, None)


def test_money_strict_and_lenient(spark):
    df = spark.createDataFrame([("HK$1,200.50",), ("HK$500.00 F.I.S./Hong Kong",), ("Not applicable",),
                                (None,), ("133.98",)], "x string")
    value, trailing = money.lenient_money("x")
    rows = df.select(money.strict_money("x").alias("s"), value.alias("l"), trailing.alias("t"),
                     money.strict_money("x", 1_000_000).alias("m")).collect()
    assert rows[0]["s"] == Decimal("1200.50")
    assert rows[1]["s"] is None and rows[1]["l"] == Decimal("500.00")
    assert rows[1]["t"] == "F.I.S./Hong Kong"
    assert rows[2]["s"] is None and rows[2]["l"] is None
    assert rows[3]["s"] is None and rows[3]["l"] is None and rows[3]["t"] is None
    # Scaling is exact: no binary floating point on the way.
    assert rows[4]["m"] == Decimal("133980000.00")


def test_name_key_strips_suffixes_without_word_boundaries(spark):
    got = _one_col(spark, ["Acme Build Co., Ltd.", "Meco Limited", "ACME  build co ltd", "Sdn Bhd Berhad",
                           "建築有限公司", None], names.name_key)
    assert got == ["ACMEBUILD", "ME", "ACMEBUILD", "", "", None]


def test_word_and_link_keys(spark):
    df = spark.createDataFrame([("K-Peak Company Limited",), ("X Co., Ltd.",), ("Hong Kong Ltd",)], "n string")
    k2, k1 = names.word_keys("n")
    rows = df.select(k2.alias("k2"), k1.alias("k1"), names.link_key("n").alias("lk")).collect()
    assert (rows[0]["k2"], rows[0]["k1"]) == ("K PEAK", None)
    assert rows[0]["lk"] == "K PEAK"
    assert rows[1]["k2"] == "X" or rows[1]["k2"] is None
    # Under two characters left: the original name, trimmed and upper-cased.
    assert rows[2]["lk"] == "HONG KONG LTD"


def test_linkable_names(spark):
    names_in = ["4,600 / Shop", "Estate / Bakery", "A / B Engineering", "  ", "Acme Ltd", "12, Road"]
    got = _one_col(spark, names_in, names.is_linkable_name)
    assert got == [False, False, True, False, True, False]
