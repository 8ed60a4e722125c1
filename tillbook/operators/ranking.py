"""Global ordering operators that never pull a whole table into one task.

Spark runs a window without ``partitionBy`` in a single partition, which is
fine for tens of rows and fatal at scale.  The operators here instead
range-partition on the ordering (Spark samples the boundaries), materialise
that layout once with a reliable checkpoint, number rows inside each range
and add the running totals of the earlier ranges.  Only one row per range
(bounded by the partition count) is ever combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import scratch_path

_PID, _POS = "_rk_pid", "_rk_pos"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` once to the cluster's shared folder.

    A Parquet copy is computed in one job (a reliable RDD checkpoint
    computes its input twice), survives lost executors, and gives the
    optimizer real file sizes for the steps that read it back.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_sums(df: DataFrame, order: list[Column], weights: dict[str, Column],
                 segment: list[str] | None = None) -> DataFrame:
    """Add one inclusive running sum per entry of ``weights`` in ``order``.

    With ``segment`` the sums restart for every value of those columns (a
    running sum per product or per account); without it the order is global.
    ``order`` must be a total order within a segment for the result to be
    unique.

    Rows are range-partitioned on (segment, order), so a segment holding a
    third of all rows is spread over many tasks: each task sums its slice,
    and the slice totals of earlier tasks of the same segment are added.
    Only one row per (task, segment) is combined across tasks.
    """
    seg = list(segment or [])
    wcols = {f"_rk_w_{i}": w for i, w in enumerate(weights.values())}
    laid = df
    for name, w in wcols.items():
        laid = laid.withColumn(name, w)
    laid = (laid.orderBy(*[F.col(c).asc_nulls_first() for c in seg], *order)
            .withColumn(_PID, F.spark_partition_id())
            .withColumn(_POS, F.monotonically_increasing_id()))
    laid = materialize(laid)
    totals = laid.groupBy(_PID, *seg).agg(*[F.sum(n).alias(n + "_t") for n in wcols])
    earlier = Window.partitionBy(*seg).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *seg, *[F.coalesce(F.sum(n + "_t").over(earlier), F.lit(0)).alias(n + "_o")
                                         for n in wcols])
    local = Window.partitionBy(_PID, *seg).orderBy(_POS).rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    with_local = laid
    for n in wcols:
        with_local = with_local.withColumn(n + "_l", F.sum(n).over(local))
    cond = [with_local[k].eqNullSafe(offsets[k]) for k in [_PID] + seg]
    joined = with_local.alias("_l").join(offsets.alias("_o"), cond)
    out = joined.select("_l.*", *[F.col(f"_o.{n}_o") for n in wcols])
    for (name, w), n in zip(weights.items(), wcols):
        out = out.withColumn(name, F.col(n + "_o") + F.col(n + "_l"))
    drop = [_PID, _POS] + [c for n in wcols for c in (n, n + "_l", n + "_o")]
    return out.drop(*drop)


def running_sum(df: DataFrame, order: list[Column], weight: str | Column | None, out: str,
                segment: list[str] | None = None) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``weight`` (see :func:`running_sums`).

    With ``weight=None`` every row weighs 1, so ``out`` is a dense 1-based
    sequence number.
    """
    w = F.lit(1).cast("bigint") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    return running_sums(df, order, {out: w}, segment).withColumn(out, F.col(out).cast("bigint"))


def dense_sequence(df: DataFrame, order: list[Column], out: str = "seq") -> DataFrame:
    """Number rows 1, 2, 3, ... without gaps in the global ``order``."""
    return running_sum(df, order, None, out)


def rank_descending(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """SQL ``RANK() OVER (ORDER BY value DESC NULLS LAST)`` at scale.

    rank = 1 + number of rows with a larger value.  Rows are first counted
    per distinct value (a map-side combined aggregate), so a value shared by
    a third of the rows is one row in the ordering step; the ranks are then
    joined back by value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rk_n"))
    ranked = running_sum(counts, [F.col(value).desc_nulls_last()], "_rk_n", "_rk_cum")
    ranks = ranked.select(value, (F.col("_rk_cum") - F.col("_rk_n") + 1).cast("int").alias(out))
    return df.join(ranks, df[value].eqNullSafe(ranks[value])).drop(ranks[value])


def id_blocks(df: DataFrame, order_id: str, blocks: int = 8192) -> tuple[int, int]:
    """(lowest id, ids per block) splitting the id range of ``df`` into ``blocks``.

    One small aggregate; the result sizes the blocks of
    :func:`blocked_running_sums` so that no block spans more than
    1/``blocks`` of the id range.
    """
    row = df.agg(F.min(order_id).alias("lo"), F.max(order_id).alias("hi")).first()
    lo, hi = (row["lo"] or 0), (row["hi"] or 0)
    return int(lo), max(1, (int(hi) - int(lo)) // blocks + 1)


def blocked_running_sums(df: DataFrame, order_id: str, weights: dict[str, Column], segment: list[str],
                         id_lo: int, block_size: int, then: list[Column] | None = None) -> DataFrame:
    """Inclusive running sums per ``segment`` in (``order_id``, ``then``) order.

    Unlike :func:`running_sums` nothing is materialised: rows are cut into
    blocks of consecutive ids (``id_lo``, ``block_size`` from
    :func:`id_blocks`), each (segment, block) is summed by its own window
    task, and the totals of earlier blocks of the same segment are added.
    A segment holding a third of all rows is therefore spread over as many
    tasks as it has blocks, and only one row per (segment, block) meets in
    the offset window.  Ids below ``id_lo`` fall in the first block.
    """
    blk = "_bk_block"
    then = list(then or [])
    wnames = {f"_bk_w_{i}": w for i, w in enumerate(weights.values())}
    laid = df.withColumn(blk, F.greatest(F.col(order_id) - F.lit(id_lo), F.lit(0)) / F.lit(block_size))
    laid = laid.withColumn(blk, F.floor(blk).cast("bigint"))
    for n, w in wnames.items():
        laid = laid.withColumn(n, w)
    local = (Window.partitionBy(*segment, blk).orderBy(F.col(order_id), *then)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for n in wnames:
        laid = laid.withColumn(n + "_l", F.sum(n).over(local))
    totals = laid.groupBy(*segment, blk).agg(*[F.sum(n).alias(n + "_t") for n in wnames])
    earlier = Window.partitionBy(*segment).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*segment, blk, *[F.coalesce(F.sum(n + "_t").over(earlier), F.lit(0)).alias(n + "_o")
                                             for n in wnames])
    joined = laid.join(offsets, [*segment, blk])
    for (name, _), n in zip(weights.items(), wnames):
        joined = joined.withColumn(name, F.col(n + "_o") + F.col(n + "_l"))
    return joined.drop(blk, *[c for n in wnames for c in (n, n + "_l", n + "_o")])
