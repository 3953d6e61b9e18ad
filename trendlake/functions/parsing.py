"""Column expressions that turn raw text into typed values.

All are built-in Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation. Unparseable input gives null instead of failing
the job, which keeps ANSI mode on for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions use \z (very end of input): Java's $ also matches before a
# final line break, which would accept "12\n" as a number.
WHOLE_NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DOTTED_DATE_RE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"
ISO_DATE_PREFIX_RE = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?\z"

# Accepted spellings of the boolean flags, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c) -> Column:
    """Text to bigint: trim spaces, optional sign, digits, an optional dropped
    '.digits' part; anything else, or a value outside 64 bits, is null."""
    t = F.trim(_col(c))
    integral = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER_RE), integral.try_cast("bigint"))


def has_fraction(c) -> Column:
    """True when the trimmed text is a whole number written with a '.digits' part."""
    t = F.trim(_col(c))
    return t.rlike(WHOLE_NUMBER_RE) & t.contains(".")


def flag(c) -> Column:
    """Text flag to boolean; unknown spellings are null."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))


def trend_date(c) -> Column:
    """Snapshot date: 'yy.dd.MM' (year.day.month, year 20yy), else a leading
    ISO 'yyyy-MM-dd' alone or followed by 'T'/space and more, else null."""
    s = _col(c)
    return (F.when(s.rlike(DOTTED_DATE_RE), F.try_to_date(F.concat(F.lit("20"), s), "yyyy.dd.MM"))
            .when(s.rlike(ISO_DATE_PREFIX_RE), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")))


def region_key(c) -> Column:
    """Region as a join and partition key: trimmed of spaces and lower-cased."""
    return F.lower(F.trim(_col(c)))


def iso_instant(c) -> Column:
    """ISO-8601 instant text (with 'Z' or an offset) to a timestamp; null if unparseable."""
    return F.try_to_timestamp(_col(c))


def url_decoded(c) -> Column:
    """URL-decode ('+' is a space, %XX is UTF-8); keep the raw text if decoding fails."""
    s = _col(c)
    return F.coalesce(F.try_url_decode(s), s)


def region_from_path(c) -> Column:
    """Value after 'region=' in the first path segment starting so, else 'unknown';
    trimmed and lower-cased."""
    padded = F.concat(F.lit("/"), _col(c))
    value = F.regexp_extract(padded, r"/region=([^/]*)", 1)
    return F.when(padded.rlike(r"/region="), region_key(value)).otherwise(F.lit("unknown"))


def path_segment_value(c, name: str) -> Column:
    """Text of the first '<name>=' path segment, as written; null when absent."""
    padded = F.concat(F.lit("/"), _col(c))
    return F.when(padded.rlike(f"/{name}="), F.regexp_extract(padded, f"/{name}=([^/]*)", 1))


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def utc_midnight(c) -> Column:
    """The timestamp at which a date starts in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(c)).cast("bigint") * F.lit(86400))
