"""Evaluate expensive expressions exactly once per row.

Catalyst substitutes a projected expression into every later use: a filter
on two fields of a parsed JSON struct, pushed below the projection, parses
the document once per field and once more for the projection.  A generator
that yields one row per input row is a boundary the optimizer neither
collapses nor pushes filters through, so the expressions computed in it run
once, and everything above reads plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str] | None = None, **columns: Column) -> DataFrame:
    """``keep`` (default: all columns) plus the named expressions, each evaluated once."""
    fields = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    passthrough = df.columns if keep is None else keep
    return df.select(*passthrough, F.inline(F.array(fields)))
