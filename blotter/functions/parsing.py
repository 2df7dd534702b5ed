"""Text-to-value conversions that turn NULL, blank or malformed text into NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock time as the services deliver it: date, 'T' or one space, time, and an
# optional fraction of 1 to 6 digits.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str) -> Column:
    """Parse ISO-like text into a zone-less timestamp.

    Surrounding spaces are ignored. Anything not matching ``WALL_CLOCK_PATTERN``
    (blank, 'N/A', other formats) or naming an impossible date gives NULL. The
    result is a ``timestamp_ntz``, so 02:30 on a clock-change day stays 02:30.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(WALL_CLOCK_PATTERN), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def parse_whole_number(text: Column | str) -> Column:
    """Read text as a decimal number and keep it as an int when it is whole.

    '25', '25.0' and '025' all give 25; blank, '25.5' or other text gives NULL.
    """
    t = F.trim(_col(text))
    number = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,9)"))
    return F.when(number == F.floor(number), number.try_cast("int"))


def text_to_bigint(text: Column | str) -> Column:
    return F.trim(_col(text)).try_cast("bigint")


def text_to_int(text: Column | str) -> Column:
    """Integer from text; zero padding is allowed ('011' gives 11)."""
    return F.trim(_col(text)).try_cast("int")


def text_to_double(text: Column | str) -> Column:
    return F.trim(_col(text)).try_cast("double")


def is_finite_number_text(text: Column | str) -> Column:
    """True when the trimmed text is a finite decimal number, with optional exponent."""
    t = F.trim(_col(text))
    return F.coalesce(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), F.lit(False))
