"""Keeping one row per key: the newest version or the first copy.

Both are written as a grouped ``max``/``min`` over a struct whose leading fields
are the ordering columns.  Unlike a window over the whole key, the aggregate is
combined map-side before the shuffle, so a key that holds a large share of all
rows (a spam account, a redelivered event) still arrives at its reducer as one
partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "_pick"


def _pick(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], newest: bool) -> DataFrame:
    row = F.struct(*[F.col(c) for c in df.columns]).alias("row")
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], row)
    agg = F.max(ordered) if newest else F.min(ordered)
    key_cols = [F.col(k).alias(f"_k{i}") if isinstance(k, str) else k.alias(f"_k{i}") for i, k in enumerate(keys)]
    return df.groupBy(*key_cols).agg(agg.alias(_PICK)).select(f"{_PICK}.row.*")


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key; nulls rank lowest.

    Null keys form one group, as in SQL grouping.  Remaining ties are broken by
    the whole row, so the result does not depend on partitioning.
    """
    return _pick(df, keys, order, newest=True)


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key (for example the earliest copy)."""
    return _pick(df, keys, order, newest=False)


def first_copy_per_id(flat: DataFrame, *columns: str) -> DataFrame:
    """One row per non-null event id: the copy received first (then smallest payload).

    Only ``columns`` (all by default) are returned and shuffled beside the order.
    """
    copies = flat.where(F.col("id").isNotNull())
    row = F.struct(*(columns or flat.columns)).alias("row")
    first = F.min(F.struct("received_at", "raw_payload", row)).alias(_PICK)
    return copies.groupBy(F.col("id").alias("_k0")).agg(first).select(f"{_PICK}.row.*")
