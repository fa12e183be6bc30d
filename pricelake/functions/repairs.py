"""Repairs for malformed but unambiguous feed values. Valid and unrecoverable values are left as they are."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_replace, replace, when

# Placeholders that markets use for "not reported", matched case-insensitively.
MISSING_PRICE_TOKENS = ("", "-", "na", "n/a", "nan", "nr")


def _strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(" \t\r\n"))


def repair_price(text: Column) -> Column:
    """Convert placeholders to null and strip thousands separators, as in `1,200` or `1,20,000`.

    `1,20` is left unchanged because its comma may be a decimal separator.
    """
    trimmed = _strip_whitespace(text)
    has_separators = trimmed.rlike(
        r"\A[1-9][0-9]{0,2}(,[0-9]{2,3}){0,3},[0-9]{3}(\.[0-9]+)?\z"
    )
    return when(has_separators, replace(trimmed, lit(","))).when(
        ~lower(trimmed).isin(*MISSING_PRICE_TOKENS), text
    )


def repair_date(text: Column) -> Column:
    """Reformat ISO dates such as `2025-03-05` as `05/03/2025`. `05/03/25` is unchanged as its year is ambiguous."""
    return regexp_replace(
        _strip_whitespace(text), r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$3/$2/$1"
    )


def repair_code(text: Column) -> Column:
    """Strip the zero fraction that spreadsheets add to integer codes, so `17.0` becomes `17`."""
    return regexp_replace(_strip_whitespace(text), r"\A([0-9]+)\.0+\z", "$1")
