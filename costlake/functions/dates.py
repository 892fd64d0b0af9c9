"""Dates, periods and calendar keys as native column expressions.

* ``parse_date``: award, tender and notice dates in the spellings the publishers use.
* ``parse_period``: year / quarter / month periods in English or Chinese notation.
* ``calendar_keys``: year, 'YYYY-MM', 'Qn' and 'YYYY Qn' from a raw date.

Impossible dates (31 February, month 13) are NULL; nothing throws under ANSI mode.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.functions.text import col_of, utrim

# English month names, abbreviated and full, to their month number.
MONTH_NUMBERS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6, "july": 7,
    "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
}
FULL_MONTHS = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]
SHORT_MONTHS = [m[:3] for m in FULL_MONTHS]


_MONTHS3 = "janfebmaraprmayjunjulaugsepoctnovdec"


def month_number(name: Column) -> Column:
    """Month number of an English month name, abbreviated or full (any case), else NULL."""
    low = F.lower(name)
    pos = F.instr(F.lit(_MONTHS3), F.substring(low, 1, 3))
    return F.when(low.isin(list(MONTH_NUMBERS)), ((pos + 2) / 3).cast("int"))


def make_date(y: Column, m: Column, d: Column) -> Column:
    """A DateType value, or NULL when the parts do not form a real date."""
    return F.try_to_date(F.concat_ws("-", y.cast("string"), m.cast("string"), d.cast("string")),
                         "y-M-d")


def clean_date_text(c: Column | str) -> Column:
    """'<br/>' and white-space runs become one space; trimmed."""
    t = F.regexp_replace(col_of(c), r"(?i)<br\s*/?>", " ")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return utrim(t)


_TIME_PREFIX = r"(?i)^[0-9]{1,2}:[0-9]{2}\s*(?:[ap]\.?m\.?)?\s*"


def _rx(t: Column, pattern: str, group: int) -> Column:
    v = F.regexp_extract(t, pattern, group)
    return F.when(v != "", v)


# Date forms by "shape": digits become 9 and letter runs become A, so one short
# comparison picks the form and the tokens give the parts.
_DATE_SHAPES = [r"^9{1,2} A ?9{4}$",      # 14 Aug2026, 14 Aug 2026
                r"^9{1,2}-A-99$",          # 7-Mar-25
                r"^9{1,2}/9{1,2}/9{4}$",   # 28/08/2026 (day first)
                r"^9{4}-9{1,2}-9{1,2}$",   # 2026-08-28
                r"^A ?9{4}$"]              # Aug 2026, August 2026


def _shape(t: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(t, "[0-9]", "9"), "[A-Za-z]+", "A")


def _tokens(t: Column) -> Column:
    return F.regexp_extract_all(t, F.lit("[0-9]+|[A-Za-z]+"), 0)


def _form(shape: Column) -> Column:
    """Which date form the shape has (1..5), NULL for none."""
    f = F.when(shape.rlike(_DATE_SHAPES[0]), F.lit(1))
    for i, p in enumerate(_DATE_SHAPES[1:], start=2):
        f = f.when(shape.rlike(p), F.lit(i))
    return f


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _ymd(tok: Column, f: Column) -> tuple[Column, Column, Column]:
    a0, a1, a2 = F.get(tok, 0), F.get(tok, 1), F.get(tok, 2)
    yy = _int(a2)
    y = (F.when(f == 1, _int(a2)).when(f == 2, F.when(yy < 70, yy + 2000).otherwise(yy + 1900))
         .when(f == 3, _int(a2)).when(f == 4, _int(a0)).when(f == 5, _int(a1)))
    name = F.when(f.isin(1, 2), a1).when(f == 5, a0)
    m = F.when(f.isin(1, 2, 5), month_number(name)).when(f == 3, _int(a1)).when(f == 4, _int(a1))
    d = F.when(f.isin(1, 2, 3), _int(a0)).when(f == 4, _int(a2)).when(f == 5, F.lit(1))
    return y, m, d


# Whole-string date forms, each read with Spark's own (case-insensitive) date
# pattern. A shape test picks the one pattern to try, so no row pays for failed
# parses of the other forms.
_DAY_MONTH_YEAR = r"^[0-9]{1,2} [A-Za-z]+ ?[0-9]{4}$"      # 14 Aug2026, 14 August 2026
_TWO_DIGIT_YEAR = r"^([0-9]{1,2})-([A-Za-z]+)-([0-9]{2})$"  # 7-Mar-25 (yy < 70 is 20yy)
_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"            # 28/08/2026
_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"                  # 2026-08-28
_MONTH_YEAR = r"^[A-Za-z]+ ?[0-9]{4}$"                      # Aug 2026, August2026 (day 1)
_SHORT_MONTH = r"(^|[0-9] )[A-Za-z]{3}( ?[0-9]{4}|-[0-9]{2})$"
_SPACE_BEFORE_YEAR = r"[A-Za-z] [0-9]{4}$"


def _named_month(t: Column, day: bool) -> Column:
    """Parse 'd Mon yyyy'-like (``day``) or 'Mon yyyy'-like text with the one fitting pattern."""
    lead = "d " if day else ""
    short, spaced = t.rlike(_SHORT_MONTH), t.rlike(_SPACE_BEFORE_YEAR)
    return (F.when(short & spaced, F.try_to_date(t, lead + "MMM yyyy"))
            .when(short, F.try_to_date(t, lead + "MMMyyyy"))
            .when(spaced, F.try_to_date(t, lead + "MMMM yyyy"))
            .otherwise(F.try_to_date(t, lead + "MMMMyyyy")))


def _parse_clean(t: Column) -> Column:
    """Date from already cleaned text ``t``; NULL for any other shape or an impossible date.

    'd-Mon-yy' takes its century explicitly, since the 'yy' pattern would read every
    year as 20yy.
    """
    yy = F.regexp_extract(t, _TWO_DIGIT_YEAR, 3).cast("int")
    year = F.when(yy < 70, yy + 2000).otherwise(yy + 1900)
    two_digit = F.concat_ws("-", F.regexp_extract(t, _TWO_DIGIT_YEAR, 1),
                            F.regexp_extract(t, _TWO_DIGIT_YEAR, 2), year.cast("string"))
    month_len = F.length(F.regexp_extract(t, _TWO_DIGIT_YEAR, 2))
    return (F.when(t.rlike(_DAY_MONTH_YEAR), _named_month(t, day=True))
            .when(t.rlike(_TWO_DIGIT_YEAR), F.when(month_len == 3, F.try_to_date(two_digit, "d-MMM-yyyy"))
                  .otherwise(F.try_to_date(two_digit, "d-MMMM-yyyy")))
            .when(t.rlike(_DAY_FIRST), F.try_to_date(t, "d/M/yyyy"))
            .when(t.rlike(_ISO), F.try_to_date(t, "yyyy-M-d"))
            .when(t.rlike(_MONTH_YEAR), _named_month(t, day=False)))


def _staged_date(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Parse cleaned text in ``text_col`` into date column ``out``."""
    return df.withColumn(out, _parse_clean(F.col(text_col)))


def _date_text(c: Column | str, lenient: bool) -> Column:
    t = clean_date_text(c)
    if lenient:
        t = utrim(F.regexp_replace(t, _TIME_PREFIX, ""))
    return t


def parse_date(c: Column | str, lenient: bool = False) -> Column:
    """Parse a raw date. Whole-string forms, first that matches wins:

    'd Mon yyyy' (space before the year optional), 'd-Mon-yy' (yy < 70 is 20yy,
    else 19yy), 'dd/mm/yyyy', ISO 'yyyy-mm-dd', 'Mon yyyy' / 'Month yyyy' (day 1).
    A time prefix such as '10:00 am' makes the value invalid unless ``lenient``.
    Prefer ``with_date`` on large inputs: it cleans the text once per row.
    """
    return _parse_clean(_date_text(c, lenient))


def with_date(df: DataFrame, src: str, out: str, lenient: bool = False) -> DataFrame:
    """Add column ``out`` = ``parse_date(src)``, cleaning the text once."""
    tmp = f"__{out}_text"
    return _staged_date(df.withColumn(tmp, _date_text(src, lenient)), tmp, out).drop(tmp)


def date_status(raw: Column | str, parsed: Column) -> Column:
    """'blank' for NULL, empty or '-', 'ok' when parsed, else 'invalid'."""
    t = clean_date_text(raw)
    return (F.when(col_of(raw).isNull() | (t == "") | (t == "-"), F.lit("blank"))
            .when(parsed.isNotNull(), F.lit("ok")).otherwise(F.lit("invalid")))


def _calendar_from_clean(t: Column) -> Column:
    pre = r"^([0-9]{4})[^0-9]([0-9]{2})"
    mm = _rx(t, pre, 2).cast("int")
    fallback = F.when((mm >= 1) & (mm <= 12), make_date(_rx(t, pre, 1), mm, F.lit(1)))
    return F.coalesce(_parse_clean(t), fallback)


def calendar_date(c: Column | str) -> Column:
    """The date behind a calendar key: ``parse_date`` first, else a leading 'YYYY?MM' (day 1)."""
    return _calendar_from_clean(clean_date_text(c))


def quarter_of(month: Column) -> Column:
    return F.concat(F.lit("Q"), (F.floor((month - 1) / 3) + 1).cast("int").cast("string"))


def calendar_columns(d: Column) -> dict[str, Column]:
    year = F.year(d)
    quarter = quarter_of(F.month(d))
    return {
        "year": year.cast("int"),
        "period": F.date_format(d, "yyyy-MM"),
        "quarter": quarter,
        "label": F.when(d.isNotNull(), F.concat_ws(" ", year.cast("string"), quarter)),
    }


def calendar_keys(c: Column | str) -> dict[str, Column]:
    """year int, period 'YYYY-MM', quarter 'Qn', label 'YYYY Qn' (NULL when no date)."""
    return calendar_columns(calendar_date(c))


def with_calendar(df: DataFrame, src: str) -> DataFrame:
    """Add year, period, quarter and label from the raw date in ``src`` (staged)."""
    df = df.withColumn("__cal_text", clean_date_text(src))
    df = _staged_date(df, "__cal_text", "__cal_parsed")
    t = F.col("__cal_text")
    pre = r"^([0-9]{4})[^0-9]([0-9]{2})"
    mm = _int(F.regexp_extract(t, pre, 2))
    fallback = F.when((mm >= 1) & (mm <= 12),
                      make_date(_int(F.regexp_extract(t, pre, 1)), mm, F.lit(1)))
    df = df.withColumn("__cal_date", F.coalesce(F.col("__cal_parsed"), fallback))
    keys = calendar_columns(F.col("__cal_date"))
    for name, expr in keys.items():
        df = df.withColumn(name, expr)
    return df.drop("__cal_text", "__cal_date", "__cal_parsed")


def _period_text(c: Column | str) -> Column:
    t = F.translate(col_of(c), "年季／", "-Q/")
    return F.regexp_replace(t, r"(?U)[月第\s]", "")


def _period_shape(t: Column) -> Column:
    """Digits -> 9, letter runs -> A, except a lone Q which stays Q."""
    x = F.regexp_replace(t, "[0-9]", "9")
    x = F.regexp_replace(x, "[A-Za-z]{2,}", "A")
    x = F.regexp_replace(x, "[A-PR-Za-pr-z]", "A")
    return F.regexp_replace(x, "q", "Q")


def _period_forms(shape: Column, tok: Column) -> dict[str, Column]:
    """The candidate parts of each period form, from the shape and tokens."""
    a0, a1, a2 = F.get(tok, 0), F.get(tok, 1), F.get(tok, 2)
    qf = (F.when(shape.rlike(r"^9{4}-?Q9$"), F.array(a0, a2))
          .when(shape.rlike(r"^9{4}-9Q$"), F.array(a0, a1))
          .when(shape.rlike(r"^Q9[-/]9{4}$"), F.array(a2, a1)))
    mf = (F.when(shape.rlike(r"^9{4}[-/]9{1,2}$"), F.array(a0, a1))
          .when(shape.rlike(r"^9{1,2}/9{4}$"), F.array(a1, a0)))
    named = shape.rlike(r"^A[-/]?9{4}$")
    return {"qf": qf, "mf": mf, "named": named, "annual": shape.rlike(r"^9{4}-?$"), "a0": a0, "a1": a1}


def _period_from_forms(qf: Column, mf: Column, named: Column, annual: Column,
                       a0: Column, a1: Column) -> tuple[Column, Column]:
    qn = _int(F.get(qf, 1))
    mn = F.when(named, month_number(a0)).otherwise(_int(F.get(mf, 1)))
    my = F.when(named, a1).otherwise(F.get(mf, 0))
    is_q = qf.isNotNull()
    is_m = mf.isNotNull() | named
    period = (F.when(is_q, F.when((qn >= 1) & (qn <= 4), F.concat(F.get(qf, 0), F.lit("-Q"),
                                                                   qn.cast("string"))))
              .when(is_m, F.when((mn >= 1) & (mn <= 12), F.format_string("%s-%02d", my, mn)))
              .when(annual, a0))
    kind = (F.when(is_q, F.lit("quarterly")).when(is_m, F.lit("monthly"))
            .when(annual, F.lit("annual")))
    return period, kind


def _period_from_clean(t: Column) -> tuple[Column, Column]:
    f = _period_forms(_period_shape(t), _tokens(t))
    return _period_from_forms(f["qf"], f["mf"], f["named"], f["annual"], f["a0"], f["a1"])


def parse_period(c: Column | str) -> tuple[Column, Column]:
    """(period, period_type) of a statistics period cell, NULLs when it is none.

    年 -> '-', 季 -> 'Q', ／ -> '/', and 月, 第 and all spaces removed first. Then:
    quarterly YYYYQn, YYYY-Qn, YYYY-nQ, Qn-YYYY, Qn/YYYY; monthly YYYY-M, YYYY/M,
    M/YYYY, Mon[-/]YYYY, Month[-/]YYYY; annual YYYY or 'YYYY-'.
    Prefer ``with_period`` on large inputs.
    """
    period, kind = _period_from_clean(_period_text(c))
    return period, F.when(period.isNotNull(), kind)


def with_period(df: DataFrame, src: Column | str, out: str = "period",
                out_type: str = "period_type") -> DataFrame:
    """Add ``out`` and ``out_type`` parsed from the period cell ``src``.

    Staged: text, then shape and tokens, then the form parts, then the period, each
    in its own projection, so every regular expression runs once per row and the
    generated code of each stage stays small.
    """
    df = df.withColumn("__per_text", _period_text(src))
    df = (df.withColumn("__per_shape", _period_shape(F.col("__per_text")))
          .withColumn("__per_tok", _tokens(F.col("__per_text"))))
    forms = _period_forms(F.col("__per_shape"), F.col("__per_tok"))
    staged = [f"__per_{k}" for k in forms]
    for k, expr in forms.items():
        df = df.withColumn(f"__per_{k}", expr)
    period, kind = _period_from_forms(*[F.col(c) for c in staged])
    df = df.withColumn(out, period).withColumn("__per_kind", kind)
    return (df.withColumn(out_type, F.when(F.col(out).isNotNull(), F.col("__per_kind")))
            .drop("__per_text", "__per_shape", "__per_tok", "__per_kind", *staged))


def title_period(c: Column | str) -> Column:
    """Release month 'YYYY-MM' from a title cell: 'YYYY 年 M 月' anywhere, a whole
    'Month YYYY', or a whole 'Mon-yy' / 'Mon/yy' / 'Mon yy' (20yy)."""
    t = utrim(c)
    zh = r"([0-9]{4})\s*年\s*([0-9]{1,2})\s*月"
    full = r"(?i)^(" + "|".join(FULL_MONTHS) + r")\s*([0-9]{4})$"
    short = r"(?i)^(" + "|".join(SHORT_MONTHS) + r")[-/ ]([0-9]{2})$"
    zm = _rx(t, zh, 2).cast("int")
    p_zh = F.when((zm >= 1) & (zm <= 12), F.format_string("%s-%02d", _rx(t, zh, 1), zm))
    p_full = F.format_string("%s-%02d", _rx(t, full, 2), month_number(_rx(t, full, 1)))
    p_short = F.format_string("%d-%02d", _rx(t, short, 2).cast("int") + 2000,
                              month_number(_rx(t, short, 1)))
    return (F.when(t.rlike(zh), p_zh).when(t.rlike(full), p_full)
            .when(t.rlike(short), p_short))
