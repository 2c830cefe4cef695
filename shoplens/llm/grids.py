"""Vectors as whole numbers on a grid, so that sums over them are exact in any order.

A component x becomes floor(steps * x) + offset, at most ``LIMIT`` in size. Rows whose
vector is null or holds a null or non-finite component are dropped. Vectors shorter than
the longest one are filled up with zeros before they are rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 1 << 27


def on_grid(rows: DataFrame, key: str, vector: str, steps: int, offset: int = 0, multiple: int = 1,
            carry: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """(id, x, then ``carry``) of every row that takes part, and the length of all x.

    The length is a multiple of ``multiple`` and at least that.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = rows.where(F.col(vector).isNotNull() & finite)
    longest = kept.agg(F.max(F.size(vector))).first()[0] or 1
    width = -(-longest // multiple) * multiple

    def cell(c):
        return F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(c.cast("double") * steps))) + offset

    filled = F.concat(F.transform(vector, cell), F.array_repeat(F.lit(offset).cast("long"), F.lit(width) - F.size(vector)))
    return kept.select(F.col(key).cast("long").alias("id"), filled.alias("x"), *carry), width
