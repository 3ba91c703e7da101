"""Parsing raw text values into typed columns.

All parsers are column expressions (JVM-side, inside whole-stage codegen);
none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# Text that stands for a missing value once stripped (compared in lower case).
NULL_SPELLINGS = ("", "null", "none", "nan")

# Text read as true (compared in lower case); any other non-null text is false.
TRUE_SPELLINGS = ("true", "t", "1", "yes", "y")

# Integer text: optional sign, ASCII digits, optionally '.' followed by zeros only.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0+)?$"


def strip_white_space(c: Column) -> Column:
    """Removes leading and trailing Unicode white space; inner white space stays."""
    return F.regexp_replace(c, EDGE_WHITE_SPACE, "")


def clean_text(c: Column) -> Column:
    """Stripped text, or null when empty or a null spelling ('null', 'none', 'nan', any case)."""
    s = strip_white_space(c)
    return F.when(~F.lower(s).isin(*NULL_SPELLINGS), s)


def is_integer_text(cleaned: Column) -> Column:
    return cleaned.rlike(INTEGER_TEXT)


def parse_integer(cleaned: Column) -> Column:
    """64-bit integer from cleaned integer text; null for null, malformed or out-of-range text."""
    whole = F.regexp_replace(cleaned, r"\.0+$", "")
    return F.when(is_integer_text(cleaned), whole.try_cast("bigint"))


def integer_ok(cleaned: Column) -> Column:
    """False exactly when the cleaned text is present but not a valid 64-bit integer."""
    return cleaned.isNull() | parse_integer(cleaned).isNotNull()


def parse_boolean(cleaned: Column) -> Column:
    """True for the true spellings in any case, false for any other non-null text, null for null."""
    return F.when(cleaned.isNotNull(), F.lower(cleaned).isin(*TRUE_SPELLINGS))


def parse_decimal(cleaned: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal from text; null when unparsable or out of range."""
    return cleaned.try_cast(f"decimal({precision},{scale})")


def parse_timestamp(cleaned: Column) -> Column:
    """Timestamp without time zone from ISO-like text; null when unparsable."""
    return cleaned.try_cast("timestamp_ntz")


def parse_date(cleaned: Column) -> Column:
    return cleaned.try_cast("date")
