"""Resolution time and the five duration classes used for reporting and prediction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    datediff,
    expr,
    lit,
    try_element_at,
)

CLASSES = (1, 2, 3, 4, 5)

# Inclusive day range of each class. All other durations map to the slowest class.
CLASS_DAYS = {1: (0, 0), 2: (1, 2), 3: (3, 5), 4: (6, 8)}
SLOWEST_CLASS = 5

# Display label for each class, and the fallback for any other value.
CLASS_LABELS = {
    1: "0 jour (Très rapide)",
    2: "1-2 jours (Rapide)",
    3: "3-5 jours (Moyenne)",
    4: "6-8 jours (Lente)",
    5: "9+ jours (Très lente)",
}
UNKNOWN_LABEL = "Inconnu"


def resolution_days(
    created_at: Column | str = "created_at", closed_at: Column | str = "closed_at"
) -> Column:
    """Return the number of calendar days between two dates, or null if either is null."""
    return datediff(closed_at, created_at)


def duration_class(duration_col: str = "duration") -> Column:
    """Bucket a duration in days into its class. Negative durations map to the slowest class."""
    when_clauses = " ".join(
        f"WHEN `{duration_col}` BETWEEN {min_days} AND {max_days} THEN {label}"
        for label, (min_days, max_days) in CLASS_DAYS.items()
    )
    return expr(
        f"CASE {when_clauses} WHEN `{duration_col}` IS NOT NULL THEN {SLOWEST_CLASS} END"
    )


def class_label(class_col: Column | str) -> Column:
    """Return the display label of a class, or ``UNKNOWN_LABEL`` for null or invalid values."""
    label_map = create_map(
        *[lit(item) for entry in CLASS_LABELS.items() for item in entry]
    )
    return coalesce(try_element_at(label_map, class_col), lit(UNKNOWN_LABEL))


def is_valid_class(class_col: str) -> Column:
    """Check whether the column value is one of the five duration classes."""
    return col(class_col).between(CLASSES[0], CLASSES[-1])
