"""Validation rules for raw numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Star text: digits, optionally a point and more digits, nothing else.
STAR_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def star_value(stars: Column) -> Column:
    """The stars as a double when the text is a valid 1-5 rating, else null."""
    text = F.trim(stars)
    value = text.try_cast("double")
    ok = text.rlike(STAR_PATTERN) & (value >= 1.0) & (value <= 5.0)
    return F.when(ok, value)


def rating_ok(rating: Column) -> Column:
    """A numeric rating is usable when present and within 1 to 5."""
    return rating.isNotNull() & (rating >= 1.0) & (rating <= 5.0)
