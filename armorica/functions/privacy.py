"""Column expressions that find and mask personal data.

The person-name rules are heuristics (two capitalised words), not a privacy guarantee: single
names, upper-case names, e-mail addresses and phone numbers pass through them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from armorica import presets
from armorica.functions.text import _col, is_blank


def matches(c, pattern: str = presets.PERSON_PATTERN_ETL) -> Column:
    """Unanchored search for ``pattern``; null text never matches."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def looks_like_person(c, pattern: str = presets.PERSON_PATTERN_ETL) -> Column:
    """True when the text holds something shaped like a first and last name."""
    return matches(c, pattern)


def flag_person_names(cols, pattern: str = presets.PERSON_PATTERN_ETL) -> Column:
    """True when any of the columns looks like it holds a person's name."""
    flags = [looks_like_person(c, pattern) for c in cols]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def mask_name(c, row_id, label: str, pattern: str = presets.PERSON_PATTERN_ETL) -> Column:
    """Replace a name that looks like a person by '<label> #<row_id>'."""
    masked = F.concat(F.lit(label + " #"), _col(row_id).cast("string"))
    return F.when(looks_like_person(c, pattern), masked).otherwise(_col(c))


def redact_text(c, pattern: str = presets.PERSON_PATTERN_ETL) -> Column:
    """Missing text gets a placeholder, text mentioning a person a notice; other text is kept."""
    return (
        F.when(is_blank(c), F.lit(presets.DESCRIPTION_MISSING))
        .when(looks_like_person(c, pattern), F.lit(presets.DESCRIPTION_ON_REQUEST))
        .otherwise(_col(c))
    )


def mask_name_by_kind(c, row_id, is_place, is_activity,
                      pattern: str = presets.PERSON_PATTERN_SERVING) -> Column:
    """Public masking: 'Lieu #id' for places, else 'Activité #id', else 'Site #id'."""
    rid = _col(row_id).cast("string")
    label = (
        F.when(F.coalesce(_col(is_place), F.lit(False)), F.lit(presets.PUBLIC_PLACE_LABEL))
        .when(F.coalesce(_col(is_activity), F.lit(False)), F.lit(presets.PUBLIC_ACTIVITY_LABEL))
        .otherwise(F.lit(presets.PUBLIC_SITE_LABEL))
    )
    return F.when(looks_like_person(c, pattern), F.concat(label, F.lit(" #"), rid)).otherwise(_col(c))


def is_identifiable(c) -> Column:
    """True unless the whole username is an anonymous handle (4-20 of a-z, 0-9, '_')."""
    return ~F.coalesce(_col(c).rlike(presets.ANONYMOUS_USERNAME), F.lit(False))
