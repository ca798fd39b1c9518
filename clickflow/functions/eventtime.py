"""Event-time text: the day key and ISO-8601 parsing.

``event.timestamp`` is free text.  Two readings of it are used, and they can
disagree on purpose:

* the **day key** is its first ten characters, unparsed (text shorter than
  that is taken whole, so ``junk`` is a day);
* the **event time** is the whole text read as ISO-8601 -
  ``yyyy-MM-dd``, optionally ``T`` or a space and ``HH:mm:ss``, an optional
  fraction of 1 to 6 digits and an optional ``Z`` or ``+hh:mm``/``-hh:mm``
  offset - converted to UTC.  No offset means UTC, a date alone is midnight,
  impossible dates and any other text give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = (r"^(\d{4}-\d{2}-\d{2})"
        r"(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?\z")
_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def day_key(ts_text: Column) -> Column:
    """First ten characters of the text, with no parsing or zone shift."""
    return F.substring(ts_text, 1, 10)


def calendar_day(ts_text: Column) -> Column:
    """The day key as a date when it is a real calendar date ``yyyy-MM-dd``."""
    key = day_key(ts_text)
    return F.when(key.rlike(_DATE), F.try_to_date(key, "yyyy-MM-dd"))


def event_time(ts_text: Column) -> Column:
    """UTC timestamp of ISO-8601 text, or null."""
    matched = ts_text.rlike(_ISO)
    date = F.regexp_extract(ts_text, _ISO, 1)
    clock = F.regexp_extract(ts_text, _ISO, 2)
    fraction = F.regexp_extract(ts_text, _ISO, 3)
    offset = F.regexp_extract(ts_text, _ISO, 4)
    normal = F.concat(
        date, F.lit(" "),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock), F.lit("."),
        F.rpad(fraction, 6, "0"),
        F.when(offset.isin("", "Z"), F.lit("+00:00")).otherwise(offset))
    return F.when(matched, F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))


def timestamp_text(ts: Column) -> Column:
    """UTC text ``yyyy-MM-dd HH:mm:ss`` plus the fraction with trailing zeros
    cut (none when zero) - how a timestamp prints as a string."""
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))
