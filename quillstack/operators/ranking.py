"""Distributed dense ranks without a single-task window.

``row_number()`` over a window with no ``partitionBy`` (or over a partition
holding a third of the rows) puts all of those rows in one task. These
operators rank by range-partitioning on the ordering keys instead, so a hot
key is spread over many tasks:

1. project the ranking keys only, ``repartitionByRange`` on them and sort
   within each range partition;
2. ``monotonically_increasing_id`` then encodes (partition index, index within
   the partition);
3. a small count table per range partition (or per range partition and key)
   gives each row's offset in the earlier range partitions;
4. the ranks join back to the full rows on the unique ranking keys.

Range boundaries come from a sample, so two runs of step 1 may cut the rows
differently. The encoded rows are therefore written once, and the count table
and the ranks both read that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstack.session import stored_copy

_LOW_BITS = (1 << 33) - 1


def _range_partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def arrival_rank(df: DataFrame, order: Sequence[str], out: str = "seq",
                 num_partitions: int | None = None, drop_copies: bool = False,
                 keys_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the 1-based rank of each row under ``order`` (ascending).

    ``order`` must be unique per row; with ``drop_copies`` rows equal in every
    ``order`` column count once (the first is kept). The only single-partition
    step is a cumulative sum over one count per range partition, which is
    broadcast back (its size is the number of partitions).

    ``keys_from`` may give the rows of ``df`` as they were before a row-wise
    step (one row in, one row out, ``order`` columns unchanged), such as
    parsing; the ranking then reads the keys there and the costly step runs
    only once, for the rows themselves.
    """
    cols = list(order)
    base = df.dropDuplicates(cols) if drop_copies else df
    keys = (keys_from if keys_from is not None else base).select(*cols)
    if drop_copies:
        keys = keys.distinct()
    n = _range_partitions(df, num_partitions)
    ranged = (keys.repartitionByRange(n, *[F.col(c) for c in cols])
                  .sortWithinPartitions(*cols)
                  .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = stored_copy(ranged, "ranks")
    counts = ranged.groupBy(F.shiftright("_mid", 33).alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    ranks = (ranged.withColumn("_part", F.shiftright("_mid", 33))
                   .join(F.broadcast(offsets), "_part")
                   .select(*cols, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
                           .cast("bigint").alias(out)))
    return base.join(ranks, cols)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], order_columns: Sequence[str],
                row_id: str, out: str = "rank", count_out: str | None = None,
                num_partitions: int | None = None, carry_all: bool = False) -> DataFrame:
    """Add ``out``: the 1-based rank of each row among rows with equal ``keys``.

    ``order`` must make rows within a key unique and ``row_id`` must be unique
    per row; ``order_columns`` names the columns ``order`` reads. A key holding
    a large share of the rows is split over several range partitions rather
    than ranked by one task. With ``count_out`` the number of rows of each key
    is added too. With ``carry_all`` every column of ``df`` is carried through
    the range shuffle instead of joined back by ``row_id`` (for narrow rows).
    """
    extra = [c for c in dict.fromkeys(order_columns) if c not in keys and c != row_id]
    if carry_all:
        # Narrow rows ride through the ranking whole: no join back to ``df``,
        # which is then derived once.
        extra += [c for c in df.columns if c not in extra and c not in keys and c != row_id]
    slim = df.select(row_id, *keys, *extra)
    n = _range_partitions(df, num_partitions)
    ranged = (slim.repartitionByRange(n, *[F.col(k) for k in keys], *order)
                  .sortWithinPartitions(*[F.col(k) for k in keys], *order)
                  .withColumn("_mid", F.monotonically_increasing_id())
                  .withColumn("_part", F.shiftright("_mid", 33)))
    ranged = stored_copy(ranged, "ranks")
    # Rows of one key inside one range partition are contiguous, so their
    # rank there is the distance from the first such row.
    firsts = ranged.groupBy("_part", *keys).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_part")
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    offsets = firsts.select(
        F.col("_part").alias("_opart"), *[F.col(k).alias(v) for k, v in renamed.items()], "_first",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"))
    cond = [F.col("_part") == F.col("_opart")] + [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
    ranks = ranged.join(offsets, cond).select(
        *([*df.columns] if carry_all else [row_id]),
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int").alias(out),
        *([F.col("_total").cast("bigint").alias(count_out)] if count_out else []))
    return ranks if carry_all else df.join(ranks, row_id)

