"""Labels derived from dimension attributes: age bands, gender labels, genres, release years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: inclusive upper edges and their labels; the last band is open-ended.
AGE_BAND_EDGES = (35, 50)
AGE_BAND_LABELS = ("18-35", "36-50", "trên 50")

# Report labels for the gender code: exactly "M" is male ("nam"), anything else female ("nữ").
MALE_CODE = "M"
MALE_LABEL = "nam"
FEMALE_LABEL = "nữ"

UNKNOWN = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(age: Column | str, edges=AGE_BAND_EDGES, labels=AGE_BAND_LABELS) -> Column:
    """Age band label.  There is no lower edge, and a null age stays null.

    ``otherwise`` is deliberately not used: it would put a null age in the
    oldest band.
    """
    age = _col(age)
    expr = F.when(age <= edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:]):
        expr = expr.when(age <= edge, label)
    return expr.when(age > edges[-1], labels[-1])


def gender_label(gender: Column | str) -> Column:
    """Report label of a gender code; null and unexpected codes read as female."""
    return F.when(_col(gender) == MALE_CODE, MALE_LABEL).otherwise(FEMALE_LABEL)


def split_genres(genres: Column | str) -> Column:
    """Genre list split on a literal pipe, untrimmed, empty elements kept.

    ``''`` gives one genre ``''``; null gives null, which explodes to nothing.
    The pattern is a regular expression, so the pipe is escaped.
    """
    return F.split(_col(genres), r"\|", -1)


def release_year(title: Column | str) -> Column:
    """Four-digit year in a trailing ``(YYYY)`` of the title, else ``'unknown'``."""
    year = F.regexp_extract(_col(title), r"\(([0-9]{4})\)\s*$", 1)
    return F.when(year != "", year).otherwise(F.lit(UNKNOWN))
