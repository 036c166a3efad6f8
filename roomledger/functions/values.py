"""Column expressions for typing, checking and ageing delivered values.

All are built from native Spark functions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON integer or a digit string, as text: optional minus sign, then ASCII digits only.
# \z is the very end; $ would also match before a final line end.
INTEGER_TEXT = r"\A-?[0-9]+\z"

# ISO 8601 instant starting with a full date: YYYY-MM-DD, then optionally T or a space and
# hh:mm, hh:mm:ss or hh:mm:ss.fraction, then optionally Z or an offset +hh:mm / -hh:mm.
ISO_INSTANT = (
    r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def int32_from_text(text: Column) -> Column:
    """The 32-bit integer a JSON number or digit string names, as bigint; null otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int")).cast("bigint")


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16LE")) / F.lit(2)).cast("int")


def fit_to_limit(text: Column, limit: int, trimmed_units: Column | None = None) -> Column:
    """The text as stored in a column of `limit` UTF-16 units.

    Text within the limit is kept as given. Text whose first `limit` units are followed
    only by spaces is cut to those units. Longer text is returned unchanged; the checks
    reject it before it is stored. `trimmed_units`, the UTF-16 length of the text without
    trailing spaces, may be passed when already computed.
    """
    trimmed = F.rtrim(text)
    if trimmed_units is None:
        trimmed_units = utf16_length(trimmed)
    # Trailing spaces are one unit each: keep as many as still fit.
    spaces = F.least(F.lit(limit) - trimmed_units, F.length(text) - F.length(trimmed))
    return F.when(trimmed_units <= F.lit(limit), F.concat(trimmed, F.repeat(F.lit(" "), spaces))).otherwise(text)


def _instant_from_parts(parts: Column) -> Column:
    # parts: year, month, day, hour, minute, second, fraction, offset ("" when absent).
    def part(index: int) -> Column:
        return F.get(parts, index)

    def number(index: int, default: str) -> Column:
        return F.when(part(index) == "", F.lit(default)).otherwise(part(index)).cast("int")

    hour, minute, second = number(3, "0"), number(4, "0"), number(5, "0")
    fraction = F.substring(F.concat(part(6), F.lit("000000")), 1, 6)
    seconds = F.concat(second.cast("string"), F.lit("."), fraction).cast("decimal(8,6)")
    # The offset is subtracted from the instant read as UTC: zone names end at 18 hours.
    offset = F.when((part(7) == "") | (part(7) == "Z"), F.lit("+00:00")).otherwise(part(7))
    offset_hour, offset_minute = F.substring(offset, 2, 2).cast("int"), F.substring(offset, 5, 2).cast("int")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    sane = (hour < 24) & (minute < 60) & (second < 60) & (offset_hour < 24) & (offset_minute < 60)
    instant = F.try_make_timestamp(
        part(0).cast("int"), part(1).cast("int"), part(2).cast("int"), hour, minute, seconds, F.lit("UTC")
    ) - F.make_dt_interval(F.lit(0), sign * offset_hour, sign * offset_minute)
    return F.when(sane, instant)


def parse_iso_instant(text: Column) -> Column:
    """The instant an ISO date-first text names, as a timestamp; null when unreadable.

    A missing offset or Z means UTC, a date alone is midnight UTC, and at most six
    fraction digits are kept. Impossible dates and times give null. Text is not trimmed.

    The pattern runs once: a full match is rewritten into its eight parts joined by `|`
    (a text that does not match is left as it is), and the parts are bound once as the
    argument of a lambda, so no part re-runs the pattern.
    """
    joined = F.regexp_replace(text, ISO_INSTANT, "$1|$2|$3|$4|$5|$6|$7|$8")
    parts = F.when(joined != text, F.split(joined, r"\|"))
    return F.get(F.transform(F.array(parts), _instant_from_parts), 0)


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant read in UTC, whatever the session time zone."""
    return F.year(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def as_of_date(as_of: dt.date | str | None) -> dt.date:
    """The report date: a date, an ISO date text, or the default 2024-06-15."""
    if as_of is None:
        return dt.date(2024, 6, 15)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def calendar_age(birthday: Column, as_of: dt.date | str | None = None) -> Column:
    """Year boundaries crossed from the birthday (UTC) to `as_of`; month and day are ignored.

    A birth after `as_of` gives zero or a negative age; a null birthday gives null.
    """
    return (F.lit(as_of_date(as_of).year) - utc_year(birthday)).cast("int")


def sex_key(sex: Column, case_sensitive: bool = False) -> Column:
    """The value sexes are compared by: trailing spaces never count, case only on request."""
    trimmed = F.rtrim(sex)
    return trimmed if case_sensitive else F.upper(trimmed)


def truncated_mean(total: str, count: str) -> Column:
    """Integer mean of aggregated columns `total` / `count`, truncated toward zero.

    21.5 gives 21 and -1.5 gives -1; a zero count gives null. `div` divides the integers
    exactly, so no floating-point rounding can move a mean across a whole number.
    """
    return F.expr(f"CASE WHEN `{count}` > 0 THEN CAST(`{total}` div `{count}` AS INT) END")
