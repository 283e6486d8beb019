"""Parsing and formatting of text fields. Unparsable text returns null instead of raising an error."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.columns import as_column

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "".join(map(chr, _WHITESPACE_CODE_POINTS))

_PADDED_PATTERN_TEMPLATE = r"\A\p{{IsWhite_Space}}*+({})\p{{IsWhite_Space}}*+\z"
_DECIMAL_PATTERN = _PADDED_PATTERN_TEMPLATE.format(
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)
_DURATION_PATTERN = _PADDED_PATTERN_TEMPLATE.format(
    "[0-9]++:0*[0-5]?[0-9]:0*[0-5]?[0-9]"
)
_PHONE_PATTERN = r"\A1[0-9]{10}\z"


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def blank_to_null(text: Column | str) -> Column:
    """Replace empty or whitespace-only strings with null, leaving other strings unchanged."""
    return F.when(trim_whitespace(text) != "", as_column(text))


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal number with optional sign and exponent, ignoring surrounding whitespace."""
    number = F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    return F.when(number.between(-sys.float_info.max, sys.float_info.max), number)


def parse_duration(text: Column | str) -> Column:
    """Parse ``H:M:S`` into seconds, ignoring surrounding whitespace. Minutes and seconds must be below 60."""
    parts = F.split(F.regexp_extract(text, _DURATION_PATTERN, 1), ":")
    hours, minutes, seconds = (
        F.get(parts, index).try_cast("long") for index in range(3)
    )
    return F.try_add(F.try_multiply(hours, F.lit(3600)), minutes * 60 + seconds)


def address_key(address: Column | str, postal_code: Column | str) -> Column:
    """Build a key from the address and postal code, normalizing case and whitespace."""

    def normalize(part: Column | str) -> Column:
        return F.upper(
            F.trim(
                F.regexp_replace(
                    F.coalesce(part, F.lit("")), r"\p{IsWhite_Space}+", " "
                )
            )
        )

    return F.concat(normalize(address), F.lit("|"), normalize(postal_code))


def is_phone(text: Column | str) -> Column:
    """Return whether the text is a mobile number: 1 followed by ten digits."""
    return as_column(text).rlike(_PHONE_PATTERN)


def plain_decimal(number: Column | str, significant: int = 12) -> Column:
    """Format a non-negative number without an exponent or trailing fractional zeros, e.g. 40, 0.25 or 0.

    ``format_string`` is slow, so it is only used when the string cast is too long or has an exponent.
    """
    cast_str = F.abs(number).cast("string")
    scientific = F.format_string(f"%.{significant - 1}e", F.abs(number))
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    padded = F.concat(
        F.repeat(F.lit("0"), -exponent), digits, F.repeat(F.lit("0"), exponent)
    )
    fixed_point = F.overlay(
        padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, F.lit(0)
    )
    text = F.when(
        ~cast_str.contains("E") & (F.length(cast_str) <= significant + 1), cast_str
    ).otherwise(fixed_point)
    return F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
