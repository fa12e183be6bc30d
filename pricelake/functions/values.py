"""Parsers from feed text to typed values. Each returns null for null or invalid input and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, regexp_replace, when

from pricelake.schema import MAX_NAME_LENGTH, PRICE_TYPE

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def _anchor_with_whitespace(pattern: str) -> str:
    return rf"\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z"


_BLANK = _anchor_with_whitespace("")
_DATE = _anchor_with_whitespace(r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})")
_INTEGER = _anchor_with_whitespace(r"[+-]?[0-9]++")
_WHOLE_PRICE = r"\A[0-9]{1,9}\z"
_DECIMAL = _anchor_with_whitespace(_MANTISSA)
_SCIENTIFIC = _anchor_with_whitespace(rf"{_MANTISSA}[eE][+-]?[0-9]++")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in day/month/year format, such as `5/3/2025` or `05/03/2025`."""
    return when(
        text.rlike(_DATE), regexp_replace(text, _DATE, "$3-$2-$1").try_cast("date")
    )


def parse_code(text: Column) -> Column:
    """Parse a signed 32-bit integer: `017` is 17, `17.0` is invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("int").cast("bigint"))


def parse_price(text: Column) -> Column:
    """Parse a decimal with magnitude below 10^10, rounding half away from zero to two places."""
    price = text.try_cast(PRICE_TYPE)
    # An exact cast of `1e-99999999` would expand every digit, so handle extreme exponents first.
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 1e-3, lit(0).cast(PRICE_TYPE)).when(
        magnitude < 1e11, price
    )
    return (
        when(text.rlike(_WHOLE_PRICE), text.cast("int").cast(PRICE_TYPE))
        .when(text.rlike(_DECIMAL), price)
        .when(text.rlike(_SCIENTIFIC), scientific)
    )


def parse_name(text: Column) -> Column:
    """Return the name unchanged if it fits in `MAX_NAME_LENGTH`. Case and whitespace are significant."""
    return when(length(text) <= MAX_NAME_LENGTH, text)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces, tabs and line breaks."""
    return text.rlike(_BLANK)


def cents(price_col: str) -> Column:
    """Convert a price column to integer cents for fast, exact arithmetic."""
    return (col(price_col) * 100).cast("bigint")


def prices_differ(left: str, right: str) -> Column:
    """Return whether any price column differs between two table aliases, using null-safe equality."""
    return expr(
        f"""not ({left}.min_price <=> {right}.min_price and {left}.max_price <=> {right}.max_price
        and {left}.modal_price <=> {right}.modal_price)"""
    )
