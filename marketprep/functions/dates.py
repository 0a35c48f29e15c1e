"""Date parsing for landed text and feed timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def iso_date_prefix(col: Column | str) -> Column:
    """The calendar date written at the start of a text as ``yyyy-mm-dd``.

    Anything after the date (a time, a zone offset) is ignored, so the result
    is the wall-clock day as written. Texts that do not begin with a valid
    date, such as ``03/04/2019``, ``2019-02-30`` or ``N/A``, give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(_ISO_PREFIX),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


# Feed date forms: RFC 822 (weekday, time and seconds optional, month names short or whole, years of two or four
# digits, numeric offset or zone name) and ISO 8601 in either case (time, seconds, fraction and offset optional).
# Times without a zone are UTC.
_RFC822_PATTERNS = ("d MMM yyyy HH:mm[:ss] Z", "d MMM yyyy HH:mm[:ss] z", "d MMM yy HH:mm[:ss] Z", "d MMM yy HH:mm[:ss] z")
_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?) ?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"


def feed_timestamp(col: Column | str) -> Column:
    """Parse an RSS or Atom date into a timestamp; NULL when no form fits."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    no_weekday = F.regexp_replace(c, r"^[A-Za-z]{3,9},\s*", "")
    short = F.regexp_replace(no_weekday, r"^([0-9]{1,2} [A-Za-z]{3})[A-Za-z]* ", "$1 ")
    zoned = (F.when(short.rlike(r":[0-9]{2}$"), F.concat(short, F.lit(" +0000")))
             .when(~short.contains(":"), F.concat(short, F.lit(" 00:00 +0000"))).otherwise(short))
    tries = [F.try_to_timestamp(zoned, F.lit(p)) for p in _RFC822_PATTERNS]
    day, time, zone = (F.regexp_extract(F.upper(c), _ISO, k) for k in (1, 2, 3))
    offset = F.when(zone.isin("", "Z"), F.lit("+00:00")).otherwise(
        F.concat(F.substring(zone, 1, 3), F.lit(":"), F.rpad(F.regexp_replace(F.substring(zone, 4, 3), ":", ""), 2, "0")))
    iso = F.concat(day, F.lit("T"), F.rpad(time, 5, "00:00"), F.when(F.length(time) > 5, F.substring(time, 6, 20)).otherwise(":00"), offset).try_cast("timestamp")
    return F.coalesce(F.when(day != "", iso), *tries)


def entry_date(published: Column, updated: Column, fallback_ts: Column) -> Column:
    """UTC date of the published time, else the updated time, else the fallback timestamp."""
    return utc_date(F.coalesce(feed_timestamp(published), feed_timestamp(updated), fallback_ts))
