"""Small column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def op_name(op: Column | str = "op") -> Column:
    """Statement type compared case-insensitively and without surrounding spaces."""
    return F.lower(F.trim(_col(op)))


def street_address(number: Column | str, name: Column | str) -> Column:
    """Street number as text, one space, street name; NULL if either part is NULL."""
    return F.concat(_col(number).cast("string"), F.lit(" "), _col(name).cast("string"))


def mask_email(email: Column | str) -> Column:
    """Lower-case hex SHA-256 of the trimmed, lower-cased address; NULL stays NULL.

    Equal addresses still match after masking, so joins and counts keep working.
    """
    return F.sha2(F.lower(F.trim(_col(email))), 256)


def digits_only(text: Column | str) -> Column:
    """The decimal digits of a value, in order (for phone numbers)."""
    return F.regexp_replace(_col(text), r"[^0-9]", "")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
