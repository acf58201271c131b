"""Category labels used to group trips in dimensions and reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive hour range for each part of the day. All other hours are night.
DAY_PARTS = {"morning": (6, 11), "afternoon": (12, 17), "evening": (18, 21)}

# Days of the week start at 1 for Sunday. The business weekend is Friday and Saturday.
BUSINESS_WEEKEND = (6, 7)
CALENDAR_WEEKEND = (7, 1)

# Distance categories in ascending order, with exclusive upper bounds in miles for all but the last.
DISTANCE_CATEGORIES = ("Very Short", "Short", "Medium", "Long", "Very Long")
DISTANCE_BOUNDS = (1, 3, 5, 10)


def first_match(cases: Iterable[tuple[Any, Column]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(label, condition)`` pairs."""
    (label, condition), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def time_of_day(time: Column) -> Column:
    """Return the time-of-day label. Null timestamps map to ``night``."""
    hour = F.hour(time)
    return first_match(
        ((label, hour.between(*bounds)) for label, bounds in DAY_PARTS.items()), "night"
    )


def day_type(time: Column, weekend_days: Sequence[int] = BUSINESS_WEEKEND) -> Column:
    """Return ``weekend`` or ``weekday``. Null timestamps map to ``weekday``."""
    return first_match([("weekend", F.dayofweek(time).isin(*weekend_days))], "weekday")


def distance_category(
    miles: Column, labels: Sequence[Any] = DISTANCE_CATEGORIES
) -> Column:
    """Bucket a distance into one of ``labels``. Infinity and NaN fall in the last bucket."""
    conditions = (miles < bound for bound in DISTANCE_BOUNDS)
    return first_match(zip(labels[:-1], conditions, strict=True), labels[-1])
