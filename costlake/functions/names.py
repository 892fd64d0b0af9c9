"""Company-name keys for matching contractors to the company registry.

* ``name_key``: upper-case letters and digits with trailing legal suffixes removed,
  the key that similarity scores compare.
* ``word_keys``: the one- and two-word search keys (legal words removed).
* ``link_key``: the 50-character key whose prefix links an award to a registry record.
* ``clean_registry_name``: a registry name reduced like the word keys, for prefix tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlake.functions.text import col_of

# Trailing legal suffixes stripped (repeatedly, without word boundaries) from a name key.
LEGAL_SUFFIXES = ["LIMITED", "LTD", "COMPANY", "CORPORATION", "CORP", "INCORPORATED", "INC",
                  "CO", "BERHAD", "PTE", "SDNBHD"]
# Whole words (any case) removed before deriving search and link keys.
LEGAL_WORDS = ["limited", "ltd", "co", "company", "corp", "corporation"]
# Words that let a name holding '/' still be linked to a company.
COMPANY_WORDS = ["limited", "ltd", "company", "corp", "corporation", "co.", "construction",
                 "engineering", "building"]

_SUFFIX_RE = "(?:" + "|".join(LEGAL_SUFFIXES) + ")+$"
_WORDS_RE = r"(?i)\b(?:" + "|".join(LEGAL_WORDS) + r")\b|(?i)\bhong\s+kong\b"


def name_key(c: Column | str) -> Column:
    """'Acme Build Co., Ltd.' -> 'ACMEBUILD'; 'Meco Limited' -> 'ME'. May be empty."""
    letters = F.regexp_replace(F.upper(col_of(c)), "[^A-Z0-9]", "")
    return F.regexp_replace(letters, _SUFFIX_RE, "")


def strip_legal_words(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), _WORDS_RE, "")


def _letter_runs(c: Column | str) -> Column:
    return F.regexp_extract_all(strip_legal_words(c), F.lit("([A-Za-z]+)"), 1)


def _key_or_null(k: Column) -> Column:
    return F.when(F.length(k) >= 2, k)


def word_keys(c: Column | str) -> tuple[Column, Column]:
    """(word_key2, word_key1): first two / first run of ASCII letters, upper-cased.

    NULL when the name has no run or the key is shorter than 2 characters.
    """
    runs = _letter_runs(c)
    k2 = F.upper(F.array_join(F.slice(runs, 1, 2), " "))
    k1 = F.upper(F.get(runs, 0))
    return _key_or_null(F.when(F.size(runs) > 0, k2)), _key_or_null(k1)


def clean_registry_name(c: Column | str) -> Column:
    """Registry name with legal words removed, its letter runs joined by single spaces."""
    return F.upper(F.array_join(_letter_runs(c), " "))


def link_key(c: Column | str) -> Column:
    """Legal words removed, punctuation/space runs to one space, trimmed, upper, 50 chars.

    When fewer than 2 characters remain the original name (trimmed, upper) is used.
    """
    c = col_of(c)
    t = F.regexp_replace(strip_legal_words(c), r"[^\p{L}\p{N}]+", " ")
    t = F.upper(F.regexp_replace(t, r"^[ ,]+|[ ,]+$", ""))
    fallback = F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.substring(F.when(F.length(t) >= 2, t).otherwise(fallback), 1, 50)


def is_linkable_name(c: Column | str) -> Column:
    """Names that may be linked: non-blank, not '4,600 / ...' or '12, ...', and with a '/'
    only when a company word is present."""
    c = col_of(c)
    t = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    low = F.lower(c)
    has_company_word = F.lit(False)
    for w in COMPANY_WORDS:
        has_company_word = has_company_word | low.contains(w)
    numeric_lead = t.rlike(r"^[0-9][0-9,]*\s*[/,]")
    return (c.isNotNull() & (t != "") & ~numeric_lead
            & (~c.contains("/") | has_company_word))
