"""Basic text expressions shared by the standardizing jobs.

All but the decoding of HTML entities are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The publishers' missing-value tokens, compared exactly (case-sensitive) after trimming.
MISSING_TOKENS = ["N.A.", "N/A", "NA", "n.a.", "n/a", "NIL", "Nil", "nil",
                  "-", "—", "–", "*", "**", "#", "..", "...", "..*"]

# A plain decimal number: optional sign, digits, optional point and digits, optional exponent.
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim white space at both ends, including no-break and other Unicode spaces."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result as NULL."""
    t = utrim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only white space."""
    c = col_of(c)
    return c.isNull() | (utrim(c) == "")


def is_blank_or_dash(c: Column | str) -> Column:
    c = col_of(c)
    t = utrim(c)
    return c.isNull() | (t == "") | (t == "-")


def is_missing_token(c: Column | str) -> Column:
    return utrim(c).isin(MISSING_TOKENS)


def is_filled(c: Column | str) -> Column:
    """Non-empty after trimming and not a missing token."""
    t = utrim(c)
    return col_of(c).isNotNull() & (t != "") & ~t.isin(MISSING_TOKENS)


def number_text(c: Column | str) -> Column:
    """Trimmed text with commas and inner white space removed."""
    return F.regexp_replace(utrim(c), r"(?U)[,\s]", "")


def is_numeric(c: Column | str) -> Column:
    """Filled, and a decimal number once commas and spaces are removed."""
    return is_filled(c) & number_text(c).rlike(DECIMAL_RE)


def to_number(c: Column | str) -> Column:
    """The cell's numeric value, or NULL when it is not numeric."""
    return F.when(is_numeric(c), number_text(c).cast("double"))


def base_name(path: Column | str) -> Column:
    return F.substring_index(col_of(path), "/", -1)


def parent_dir(path: Column | str) -> Column:
    return F.regexp_extract(col_of(path), r"^(.*)/[^/]*$", 1)


def lower_suffix(path: Column | str) -> Column:
    """Lower-cased file suffix without the dot ('' when none)."""
    return F.lower(F.regexp_extract(base_name(path), r"\.([^./]*)$", 1))


def file_stem(path: Column | str) -> Column:
    return F.regexp_replace(base_name(path), r"\.[^./]*$", "")


def unescape(c: Column) -> Column:
    """Text with the entities for markup characters decoded, the ampersand last."""
    for entity, char in (("&quot;", '"'), ("&#39;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


@pandas_udf(StringType())
def decode_entities(text: pd.Series) -> pd.Series:
    """Text with all HTML entities decoded, named and numbered ones."""
    return text.map(html.unescape, na_action="ignore")


def text_lines(page: Column) -> Column:
    """The non-blank lines of a page's text, each tag ending a line."""
    lines = F.transform(F.split(decode_entities(F.regexp_replace(page, "<[^>]*>", "\n")), "\n"), utrim)
    return F.filter(lines, lambda line: line != "")


def labelled_value(lines: Column, label: str) -> Column:
    """What follows ``label`` and a colon: the rest of that line or, if the line ends there, the next
    line, unless that is a label itself. A colon may start a line of its own. NULL without the label."""
    names = F.transform(lines, lambda line: F.lower(utrim(F.substring_index(line, ":", 1))))
    at = F.array_position(names, label.lower()).cast("int")  # counted from 1, so this is the next line's index
    with_colon = F.get(lines, at - 1).contains(":")
    last = F.when(with_colon, at - 1).otherwise(at)  # the line that holds the colon
    value = utrim(F.regexp_replace(F.get(lines, last), "^[^:]*:", ""))
    following = F.get(lines, last + 1)
    is_label = following.contains(":") | F.coalesce(F.get(lines, last + 2).startswith(":"), F.lit(False))
    return F.when(at > 0, F.when(value != "", value).when(~is_label, following))
