"""Business labels derived from coded columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band by the part of a segment code after its first character.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
# Demographic by the first character of a segment code (case-sensitive).
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "Unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(key: Column, table: dict[str, str]) -> Column:
    out = None
    for code, label in table.items():
        out = (F.when(key == code, label) if out is None else out.when(key == code, label))
    return out.otherwise(UNKNOWN)


def age_band(segment) -> Column:
    """Young Adults, Middle Aged, Retirees or Unknown (NULL segments too)."""
    return _lookup(F.substr(_col(segment), F.lit(2)), AGE_BANDS)


def demographic(segment) -> Column:
    """Couples, Families or Unknown from the segment's first character."""
    return _lookup(F.substring(_col(segment), 1, 1), DEMOGRAPHICS)
