"""Column expressions for cleaning text, codes, numbers, flags and dates.

Every function maps ``Column`` to ``Column`` with built-in Spark expressions, so it stays in
whole-stage code generation and runs on the executors.  None of them reads the clock: run
instants are passed in as Python datetimes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from armorica import presets

_WS = presets.WS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip every kind of Unicode whitespace from both ends; inner text is kept."""
    return F.trim(_col(c), F.lit(presets.WS_TEXT))


def is_blank(c) -> Column:
    """True for null, empty or whitespace-only text."""
    return F.coalesce(F.length(trim_ws(c)) == 0, F.lit(True))


def blank_to_null(c) -> Column:
    """Null when the text is blank, else the text unchanged."""
    return F.when(~is_blank(c), _col(c))


def split_pair(c, sep: str = "#") -> tuple[Column, Column]:
    """Split at the first ``sep``: (before, after). No separator gives (whole text, null)."""
    parts = F.split(_col(c), _quote(sep), 2)
    return F.get(parts, 0), F.get(parts, 1)


def uri_fragments(c, default: str = presets.UNKNOWN_CATEGORY, sep: str = "|") -> Column:
    """Labels of ``|``-joined category URIs: text after each last ``#``, trimmed, joined by '; '."""
    parts = F.split(_col(c), _quote(sep), -1)
    labels = F.array_join(F.transform(parts, lambda p: trim_ws(F.substring_index(p, "#", -1))), "; ")
    return F.when(is_blank(c), F.lit(default)).otherwise(labels)


def dedup_tokens(c, sep: str = ";", joiner: str = "; ") -> Column:
    """Trim ``sep``-separated tokens, drop empty and repeated ones keeping first-seen order."""
    tokens = F.transform(F.split(_col(c), _quote(sep), -1), lambda t: trim_ws(t))
    kept = F.array_distinct(F.filter(tokens, lambda t: F.length(t) > 0))
    return F.when(_col(c).isNotNull(), F.array_join(kept, joiner))


def normalize_text(c) -> Column:
    """Lower-case, keep a-z, French accented letters and whitespace, space out the rest."""
    lowered = F.lower(_col(c))
    spaced = F.regexp_replace(lowered, rf"[^a-z{presets.FRENCH_LETTERS}{presets.WS_CHARS}]", " ")
    collapsed = F.regexp_replace(spaced, rf"{_WS}+", " ")
    return F.coalesce(trim_ws(collapsed), F.lit(""))


def keyword_pattern(keywords=presets.ACTIVITY_KEYWORDS) -> str:
    """One case-insensitive alternation that finds any keyword as a substring."""
    return "(?iu)" + "|".join(rf"\Q{k}\E" for k in keywords)


def contains_keyword(c, keywords=presets.ACTIVITY_KEYWORDS) -> Column:
    """True when any keyword is a substring of the text; null text gives false."""
    return F.coalesce(_col(c).rlike(keyword_pattern(keywords)), F.lit(False))


def parse_bool(c, true_texts=presets.TRUE_TEXTS) -> Column:
    """Text flag: trimmed and lower-cased, one of ``true_texts`` is true; all else is false."""
    return F.coalesce(F.lower(trim_ws(_col(c).cast("string"))).isin(*true_texts), F.lit(False))


_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Decimal numbers that are too short to be infinite.
_SHORT_DECIMAL = r"\A[+-]?([0-9]{1,200}(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})?\z"


def parse_decimal(c) -> Column:
    """Finite decimal number from text (sign, digits, fraction, exponent); anything else is null."""
    t = trim_ws(c)
    value = t.try_cast("double")
    return F.when(t.rlike(_SHORT_DECIMAL), value).when(t.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def parse_point(c, sep: str = ",") -> tuple[Column, Column]:
    """Parse 'lat,lon' text into two doubles, both or neither."""
    parts = F.split(_col(c), _quote(sep), -1)
    lat, lon = parse_decimal(F.get(parts, 0)), parse_decimal(F.get(parts, 1))
    ok = (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


def nan_to_null(c) -> Column:
    """Double with NaN replaced by null."""
    return F.when(~F.isnan(_col(c)), _col(c))


def day_start(as_of: datetime) -> datetime:
    """Midnight UTC of the run instant's day."""
    as_of = as_of.astimezone(timezone.utc)
    return datetime(as_of.year, as_of.month, as_of.day, tzinfo=timezone.utc)


def parse_instant(c) -> Column:
    """Read mixed update-time texts as instants.

    Accepted: ISO-8601 with an offset or 'Z' (``yyyy-MM-ddTHH:mm:ss``); ``yyyy-MM-dd HH:mm:ss``
    and ``yyyy-MM-dd`` in UTC; ``dd/MM/yyyy HH:mm`` in UTC. Non-existent dates fail. The
    UTC forms get an explicit 'Z' so the result does not depend on the session time zone.
    """
    t = _col(c)
    z = F.concat(t, F.lit("Z"))
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(z, F.lit("yyyy-MM-dd HH:mm:ssXXX")),
        F.try_to_timestamp(z, F.lit("yyyy-MM-ddXXX")),
        F.try_to_timestamp(z, F.lit("dd/MM/yyyy HH:mmXXX")),
    )


def parse_timestamp(c, as_of: datetime) -> Column:
    """``parse_instant``, with the run day (midnight UTC) as the fallback."""
    return F.coalesce(parse_instant(c), F.lit(day_start(as_of)))


def utc_iso_text(ts) -> Column:
    """Instant as 'yyyy-MM-ddTHH:mm:ss+00:00' text, whatever the session time zone."""
    utc_wall = F.convert_timezone(None, F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")


def local_date_to_utc(c, tz: str = presets.FEED_TZ) -> Column:
    """Strict ``yyyy-MM-dd`` text as local midnight in ``tz``, as an instant."""
    t = _col(c)
    return F.when(
        t.rlike(r"\A\d{4}-\d{2}-\d{2}\z"),
        F.try_to_timestamp(F.concat(t, F.lit(" " + tz)), F.lit("yyyy-MM-dd VV")),
    )


def _quote(sep: str) -> str:
    import re

    return re.escape(sep)
