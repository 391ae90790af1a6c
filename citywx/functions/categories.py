"""Category indicators and report labels for incident types.

Types are matched exactly: case and spaces matter, so 'theft', 'THEFT ' and
'MOTOR VEHICLE THEFT' all fall into the catch-all category.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citywx.schemas import CATEGORIES, CATEGORY_COUNT_COLUMNS, FORM_TYPE_LABELS, NAMED_TYPES


def category_indicators(primary_type: Column) -> list[Column]:
    """Eight 0/1 columns named by CATEGORIES; exactly one is 1 for a non-null type."""
    named = [
        (primary_type == t).cast("int").alias(name)
        for t, name in zip(NAMED_TYPES, CATEGORIES[:-1])
    ]
    other = (~primary_type.isin(*NAMED_TYPES)).cast("int").alias(CATEGORIES[-1])
    return named + [other]


def category_count_aggregates() -> list[Column]:
    """crime_count and the eight category sums over rows carrying indicators."""
    return [F.count(F.lit(1)).alias("crime_count")] + [
        F.sum(name).cast("long").alias(col) for name, col in zip(CATEGORIES, CATEGORY_COUNT_COLUMNS)
    ]


def form_type_label(form_type: Column) -> Column:
    """Report label of a form type; null for any other text."""
    pairs = [x for t, label in FORM_TYPE_LABELS for x in (F.lit(t), F.lit(label))]
    return F.try_element_at(F.create_map(*pairs), form_type)


def count_column_of_form_type(form_type: str) -> str:
    """Name of the community-view column counting a form type."""
    types = [t for t, _ in FORM_TYPE_LABELS]
    if form_type not in types:
        raise ValueError(f"not a report type: {form_type!r}")
    return CATEGORY_COUNT_COLUMNS[types.index(form_type)]
