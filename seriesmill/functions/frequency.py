"""Map a free-text frequency such as "Weekly, Ending Friday" to a series' refresh and validation rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Classes in match order: "biweekly" and "semiannual" must precede their substrings "weekly" and "annual".
FREQUENT_CLASSES = ("daily", "biweekly", "weekly", "monthly", "quarterly")
ALL_CLASSES = (*FREQUENT_CLASSES, "semiannual", "annual")
OTHER = "other"

# Days to wait between two checks of a series.
CHECK_INTERVAL_DAYS = {
    "daily": 1,
    "weekly": 1,
    "biweekly": 2,
    "monthly": 2,
    "quarterly": 7,
}
# Refresh order for runs with a limit; lower values go first.
REFRESH_PRIORITY = {
    "daily": 1,
    "weekly": 2,
    "biweekly": 3,
    "monthly": 4,
    "quarterly": 5,
}
# Maximum interval between consecutive dates that doesn't count as a gap; daily series skip long weekends.
ALLOWED_STEP_DAYS = {
    "daily": 4,
    "weekly": 7,
    "biweekly": 14,
    "monthly": 31,
    "quarterly": 92,
}
# Maximum age of the latest observation before a series is stale: about three periods.
ALLOWED_AGE_DAYS = {
    "daily": 7,
    "weekly": 21,
    "biweekly": 42,
    "monthly": 93,
    "quarterly": 276,
}
# Minimum and maximum number of days between consecutive dates in each class.
STEP_RANGE_DAYS = {
    "daily": (1, 3),
    "weekly": (7, 7),
    "biweekly": (14, 14),
    "monthly": (28, 31),
    "quarterly": (89, 92),
    "semiannual": (181, 184),
    "annual": (365, 366),
}


def is_frequent(frequency: Column) -> Column:
    """Return true for series published at least quarterly, and false for null."""
    return frequency.isNotNull() & frequency.rlike(f"(?i){'|'.join(FREQUENT_CLASSES)}")


def lookup_by_frequency(
    frequency: Column, lookup: Mapping[str, int | str], default: int | str | None = None
) -> Column:
    """Return the ``lookup`` value for the first of its classes found in ``frequency``, ignoring case."""
    matches = [
        F.when(frequency.rlike(f"(?i){name}"), lookup[name])
        for name in ALL_CLASSES
        if name in lookup
    ]
    return F.coalesce(*matches, F.lit(default))


def frequency_class(
    frequency: Column,
    classes: Iterable[str] = FREQUENT_CLASSES,
    default: str | None = OTHER,
) -> Column:
    """Return the first of ``classes``, in match order, found in ``frequency``, ignoring case."""
    return lookup_by_frequency(frequency, {name: name for name in classes}, default)


def classify_step_days(days: Column) -> Column:
    """Infer the frequency class from the number of days between consecutive dates."""
    matches = [
        F.when(days.between(min_days, max_days), name)
        for name, (min_days, max_days) in STEP_RANGE_DAYS.items()
    ]
    return F.coalesce(*matches, F.lit(OTHER))
