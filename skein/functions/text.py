"""Column expressions for raw text lines and plan fields.

Every helper returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and works the same in batch and
streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted by the network-name scrub: the whole range U+0020..U+003F
# (space, digits and most ASCII punctuation), plus '[', ']' and '_'.
SCRUB_PATTERN = r"[\x20-\x3F\[\]_]"

# A line is blank when it holds only characters up to U+0020.
BLANK_PATTERN = r"\A[\x00-\x20]*\z"

# Decimal number text, as accepted for ages: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Integer text: optional sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Calendar date written year-month-day with a four-digit year.
YMD_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c: Column | str) -> Column:
    """Drop exactly one carriage return at the end of a line (CR LF files)."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def is_blank(c: Column | str) -> Column:
    """True when the text holds only characters up to U+0020 (tabs count, U+00A0 does not)."""
    return _col(c).rlike(BLANK_PATTERN)


def split_fields(c: Column | str, sep: str = ",", keep_trailing: bool = True) -> Column:
    """Split on every separator, ignoring quotes.

    With ``keep_trailing`` all fields are kept (``a,b,,`` has 4). Without it,
    trailing empty fields are dropped the way ``String.split`` does: a line of
    only separators has no fields and a line without one has a single field.
    """
    col = _col(c)
    esc = "\\" + sep if sep in r".[]{}()\*+?^$|" else sep
    if keep_trailing:
        return F.split(col, esc, -1)
    stripped = F.regexp_replace(col, f"(?:{esc})+\\z", "")
    return F.when((stripped == "") & col.contains(sep), F.array().cast("array<string>")).otherwise(
        F.split(stripped, esc, -1)
    )


def scrub_special_chars(c: Column | str) -> Column:
    """Delete space, digits, ASCII punctuation up to '?', and '[', ']', '_'; NULL stays NULL."""
    return F.regexp_replace(_col(c), SCRUB_PATTERN, "")


def composite_key(a: Column | str, b: Column | str, sep: str = "") -> Column:
    """Concatenate two ids as decimal text; NULL when either is NULL.

    With the default empty separator (1, 23) and (12, 3) both give '123'.
    """
    parts = [_col(a).cast("string"), _col(b).cast("string")]
    if sep:
        parts.insert(1, F.lit(sep))
    return F.concat(*parts)


def classify_protocol(c: Column | str) -> Column:
    """'secured' for an 'https' prefix, 'non secured' for 'http', else 'no protocol' (case-sensitive)."""
    col = _col(c)
    return (
        F.when(col.startswith("https"), F.lit("secured"))
        .when(col.startswith("http"), F.lit("non secured"))
        .otherwise(F.lit("no protocol"))
    )


def parse_int32(c: Column | str) -> Column:
    """Integer text (optional sign, digits only) within 32-bit range, else NULL."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def is_int32_or_null(c: Column | str) -> Column:
    col = _col(c)
    return col.isNull() | parse_int32(col).isNotNull()


def parse_ymd_date(c: Column | str) -> Column:
    """A real calendar date written yyyy-M-d (one- or two-digit month and day), else NULL."""
    col = _col(c)
    return F.when(col.rlike(YMD_PATTERN), F.try_to_date(col, "yyyy-M-d"))


def parse_decimal(c: Column | str) -> Column:
    """Text trimmed of spaces and read as a decimal number ('40.5', ' 42'); other text gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def tokenize(c: Column | str) -> Column:
    """Split on every single space U+0020, keeping empty tokens, case and punctuation."""
    return F.split(_col(c), " ", -1)


def first_field(c: Column | str, sep: str = ",") -> Column:
    """Text before the first separator, or the whole text when there is none."""
    return F.substring_index(_col(c), sep, 1)


def join_fields(cols: list[Column | str], sep: str = ",") -> Column:
    """Render a record as one delimited line; NULL fields become empty."""
    return F.array_join(F.array(*[_col(c) for c in cols]), sep, "")


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, hour))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the fixed window of ``seconds`` that holds a timestamp, aligned to the epoch."""
    micros = F.unix_micros(_col(ts))
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def register_scrub_function(spark, name: str = "scrub_network_name") -> None:
    """Make the network-name scrub callable from SQL as ``name(text)``.

    It is a SQL function over ``regexp_replace``, so SQL callers get the same
    native expression as DataFrame callers, not an opaque Python UDF.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        f"RETURN regexp_replace(s, '[\\\\x20-\\\\x3F\\\\[\\\\]_]', '')"
    )
