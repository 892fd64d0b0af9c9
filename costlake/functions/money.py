"""Money amounts as exact decimals.

Amounts are parsed from text straight into decimals and rounded half-even to cents,
so no value ever passes through binary floating point (133.98 million is
133980000.00, not 133979999.99999999).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlake.functions.text import col_of, utrim

MONEY = "decimal(20,2)"
_WIDE = "decimal(38,10)"
_PLAIN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def to_cents(text: Column, scale: int = 1) -> Column:
    """Decimal text times ``scale``, rounded half-even to cents; NULL unless plain decimal."""
    value = F.when(text.rlike(_PLAIN), text.try_cast(_WIDE))
    if scale != 1:
        value = value * F.lit(scale).cast("decimal(10,0)")
    return F.bround(value, 2).try_cast(MONEY)  # NULL if it does not fit


def strict_text(c: Column | str) -> Column:
    """Trimmed text with ',', 'HK$', '$' and spaces removed."""
    t = utrim(c)
    t = F.regexp_replace(t, r"HK\$", "")
    return F.regexp_replace(t, r"(?U)[,$\s]", "")


def strict_money(c: Column | str, scale: int = 1) -> Column:
    """The amount when the cleaned text is a plain decimal number, else NULL."""
    return to_cents(strict_text(c), scale)


def published_money(c: Column | str, scale: int = 1) -> Column:
    """The amount when the text without ',', 'HK$' and '$' is a plain decimal number, else NULL. White space
    inside the number makes it NULL too."""
    return to_cents(utrim(F.regexp_replace(utrim(c), r"HK\$|[,$]", "")), scale)


_LENIENT = r"(?s)^.*?(?:HK\$|\$)?\s*([0-9][0-9,]*(?:\.[0-9]+)?)(.*)$"


def lenient_money(c: Column | str) -> tuple[Column, Column]:
    """(amount, trailing text): the first number in the text, after an optional 'HK$' or '$'."""
    t = col_of(c)
    has = t.rlike(r"[0-9]")
    num = F.regexp_replace(F.regexp_extract(t, _LENIENT, 1), ",", "")
    rest = utrim(F.regexp_extract(t, _LENIENT, 2))
    value = F.when(has, to_cents(num))
    trailing = F.when(has & (rest != ""), rest)
    return value, trailing


def rent_value(c: Column | str) -> Column:
    """A rent cell: NULL when shaped like a d/m/y date, else its digits and dots as a number."""
    t = utrim(c)
    digits = F.regexp_replace(t, r"[^0-9.]", "")
    return (F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}$"), F.lit(None).cast("double"))
            .when(digits.rlike(_PLAIN), digits.cast("double")))
