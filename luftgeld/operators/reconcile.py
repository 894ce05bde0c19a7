"""Comparison of tables as multisets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_differences(left: DataFrame, right: DataFrame, columns: list[str], n_left: str, n_right: str) -> DataFrame:
    """The distinct rows over ``columns`` that do not occur equally often in both
    tables, with their counts.  Nulls are equal, and empty text counts as null.

    Both tables go through one aggregation, which counts repeats before the
    shuffle; neither is joined or sorted."""
    sides = []
    for table, counts in ((left, (1, 0)), (right, (0, 1))):
        texts = {name for name, kind in table.dtypes if kind == "string"}
        values = [F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in columns]
        sides.append(table.select(*values, *[F.lit(n).alias(name) for n, name in zip(counts, (n_left, n_right))]))
    counted = sides[0].union(sides[1]).groupBy(*columns).agg(F.sum(n_left).alias(n_left), F.sum(n_right).alias(n_right))
    return counted.where(F.col(n_left) != F.col(n_right))
