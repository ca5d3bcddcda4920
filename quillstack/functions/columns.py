"""Computing expensive columns exactly once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """Select ``keep`` plus ``computed`` so each computed column is evaluated once.

    The computed columns come out of a one-row ``inline(array(struct(...)))``
    generator. Catalyst neither pushes a filter on them below the generator
    nor inlines their expressions into later projections, so a consumer that
    filters on a parsed field (say, usable files only) does not re-parse the
    row inside its filter.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)
