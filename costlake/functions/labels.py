"""Labels of statistics columns and material names.

* ``display_label``: marks (* ^ @ #) removed and white space collapsed.
* ``identifier``: a snake_case column identifier.
* ``indicator_category`` / ``indicator_unit``: keyword classification of a column label.
* ``group_code`` / ``contractor_status``: decoding of an approved-contractor category cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlake.functions.text import col_of, utrim


def display_label(c: Column | str) -> Column:
    t = F.regexp_replace(col_of(c), r"[*^@#]", "")
    return utrim(F.regexp_replace(t, r"(?U)\s+", " "))


def identifier(c: Column | str) -> Column:
    """'Wages & Cost (%)' -> 'wages_and_cost_pct'. May be empty."""
    t = F.regexp_replace(col_of(c), r"[()（）\[\]【】]", " ")
    t = F.regexp_replace(t, "&", " and ")
    t = F.regexp_replace(t, "%", " pct ")
    t = F.regexp_replace(t, "[^A-Za-z0-9]+", "_")
    return F.lower(F.regexp_replace(t, "^_+|_+$", ""))


def indicator_category(c: Column | str) -> Column:
    """First rule wins, on the lower-cased original label."""
    low = F.lower(col_of(c))
    has_index_or_cost = low.contains("index") | low.contains("cost")
    return (F.when(low.contains("material") & has_index_or_cost, F.lit("material_cost_index"))
            .when((low.contains("labour") | low.contains("labor") | low.contains("wage"))
                  & has_index_or_cost, F.lit("labor_cost_index"))
            .when(low.contains("gross value"), F.lit("gross_value_of_construction_work"))
            .when(low.contains("output") | low.contains("value of construction"), F.lit("output"))
            .when(low.contains("employment") | low.contains("persons engaged"), F.lit("employment"))
            .otherwise(F.lit("other")))


def indicator_unit(c: Column | str) -> Column:
    """Text inside a trailing '(...)', else 'index' when the label holds that word."""
    t = utrim(c)
    inner = utrim(F.regexp_extract(t, r"\(([^()]*)\)$", 1))
    return (F.when(t.rlike(r"\([^()]*\)$"), inner)
            .when(t.rlike(r"(?i)\bindex\b"), F.lit("index")))


def group_code(c: Column | str) -> Column:
    """First character once tags and leading white space are removed ('CP' -> 'C')."""
    t = F.regexp_replace(F.regexp_replace(col_of(c), "<[^>]*>", ""), r"(?U)^\s+", "")
    return F.when(t != "", F.substring(t, 1, 1))


def contractor_status(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(F.lower(c).contains("suspended") | c.contains("取消投標資格"),
                  F.lit("suspended")).otherwise(F.lit("active"))
