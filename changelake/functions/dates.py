"""Date-string handling for the users table.

Source rows hold dates in three forms that all denote the same instant:

* ISO-8601 with ``Z``: ``1990-07-01T11:00:00.000Z`` (the fraction is optional)
* SQL datetime in UTC: ``1990-07-01 11:00:00``
* weekday, month, day, time, zone name, year: ``Sun Jul 01 12:00:00 BST 1990``
  where the zone is ``GMT`` (UTC) or ``BST`` (UTC+1)

``normalize_timestamp`` maps all three to the sortable UTC form
``yyyy-MM-dd HH:mm:ss`` (anything else gives NULL), and ``datetime_to_text``
renders that instant back in UK civil time with its zone label. Neither relies
on the session time zone: timestamps are built as ``TIMESTAMP_NTZ`` and
formatted by casting to text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# English three-letter weekday names, Sunday first (Spark's dayofweek order).
WEEKDAY_ABBREVIATIONS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
# UK zone labels by whole-hour offset from UTC: Greenwich Mean Time,
# British Summer Time, British Double Summer Time.
UK_ZONE_LABELS = {0: "GMT", 1: "BST", 2: "BDST"}
# Offset from UTC, in hours, of the zone names accepted when parsing.
PARSE_ZONE_OFFSETS = {"GMT": 0, "BST": 1}

_ISO = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?Z?$"
_NAMED = (rf"^(?i)({'|'.join(WEEKDAY_ABBREVIATIONS)}) ([a-z]{{3}}) (\d{{1,2}}) (\d{{2}}):(\d{{2}}):(\d{{2}}) "
          r"(gmt|bst) (\d{4})$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ntz(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    return F.try_make_timestamp_ntz(y.cast("int"), mo.cast("int"), d.cast("int"),
                                    h.cast("int"), mi.cast("int"), s.cast("int"))


def parse_user_datetime(value: Column | str) -> Column:
    """The UTC instant a users date string denotes, as ``TIMESTAMP_NTZ``; else NULL."""
    v = F.trim(_col(value))
    iso_ok = v.rlike(_ISO) & (
        v.contains("T") & v.endswith("Z") | ~v.contains("T") & ~v.endswith("Z") & ~v.contains("."))
    iso = _ntz(*(F.regexp_extract(v, _ISO, i) for i in range(1, 7)))
    month_names = F.array(*(F.lit(m.lower()) for m in MONTH_ABBREVIATIONS))
    month = F.array_position(month_names, F.lower(F.regexp_extract(v, _NAMED, 2)))
    zone = F.upper(F.regexp_extract(v, _NAMED, 7))
    offset = F.when(zone == "BST", F.lit(PARSE_ZONE_OFFSETS["BST"])).otherwise(
        F.lit(PARSE_ZONE_OFFSETS["GMT"]))
    local = _ntz(F.regexp_extract(v, _NAMED, 8), month, F.regexp_extract(v, _NAMED, 3),
                 F.regexp_extract(v, _NAMED, 4), F.regexp_extract(v, _NAMED, 5),
                 F.regexp_extract(v, _NAMED, 6))
    named = F.timestamp_add("HOUR", -offset, local)
    return (F.when(iso_ok, iso)
            .when(v.rlike(_NAMED) & (month > 0), named))


def normalize_timestamp(value: Column | str) -> Column:
    """Rewrite a users date string as ``yyyy-MM-dd HH:mm:ss`` in UTC, or NULL.

    Fractions of a second are dropped. The output is a fixed point: normalising
    it again returns it unchanged.
    """
    return F.substring(parse_user_datetime(value).cast("string"), 1, 19)


def datetime_to_text(value: Column | str, zone: str = "Europe/London") -> Column:
    """Render a users date as ``EEE MMM dd HH:mm:ss L yyyy`` in UK civil time.

    The civil time and its offset come from the time-zone database, and ``L``
    names the offset (GMT, BST, BDST). NULL when the date does not normalise.
    """
    utc = parse_user_datetime(value)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    offset_hours = F.floor(F.timestamp_diff("MINUTE", utc, local) / F.lit(60))
    label = F.element_at(
        F.create_map(*(x for k, v in UK_ZONE_LABELS.items() for x in (F.lit(k), F.lit(v)))),
        offset_hours.cast("int"))
    weekday = F.element_at(F.array(*map(F.lit, WEEKDAY_ABBREVIATIONS)), F.dayofweek(local))
    month = F.element_at(F.array(*map(F.lit, MONTH_ABBREVIATIONS)), F.month(local))
    clock = F.substring(local.cast("string"), 12, 8)
    text = F.concat_ws(" ", weekday, month, F.lpad(F.dayofmonth(local).cast("string"), 2, "0"),
                       clock, label, F.lpad(F.year(local).cast("string"), 4, "0"))
    return F.when(utc.isNotNull() & label.isNotNull(), text)
