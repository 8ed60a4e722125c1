"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source is due the same number of copies.  Its whole part
is taken outright; the fractional part is an inclusion probability.  The
flight phase moves these probabilities, three documents at a time, along
directions that change neither the source's expected words nor its expected
documents, until all but a dozen are 0 or 1.  The landing settles those by
the outcome whose words come closest to what is still owed.

Large sources fly in blocks, in parallel, and the few documents that each
block leaves open fly together in the next pass.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.located import LOCATOR, stored, unused_name, with_locator
from tillbook.operators.ranking import dense_sequence, materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_ROWS = 20_000
LANDING_ROWS = 12
_NEAR = 1e-9


def direction(a: float, b: float, c: float) -> tuple[float, float, float]:
    """A change of three probabilities that keeps their sum and the words expected of sizes a, b, c."""
    return (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)


def fly(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move the probabilities ``chances`` to 0 or 1, except at most two of them."""
    p, s = chances.tolist(), sizes.tolist()
    draws = iter(rng.random(len(p) + 3).tolist())
    open_rows: list[int] = []
    for new in range(len(p)):
        if _NEAR < p[new] < 1 - _NEAR:
            open_rows.append(new)
        while len(open_rows) == 3:
            change = direction(*(s[i] for i in open_rows))
            up = min((1 - p[i]) / u if u > 0 else p[i] / -u for i, u in zip(open_rows, change) if u)
            down = min(p[i] / u if u > 0 else (1 - p[i]) / -u for i, u in zip(open_rows, change) if u)
            step = up if next(draws) * (up + down) < down else -down
            for i, u in zip(open_rows, change):
                p[i] += step * u
                if not _NEAR < p[i] < 1 - _NEAR:
                    p[i] = float(round(p[i]))
            open_rows = [i for i in open_rows if 0 < p[i] < 1]
    return np.array(p)


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Settle the few open probabilities so that the words taken come closest to those expected, then the documents."""
    p = np.where(np.minimum(chances, 1 - chances) > _NEAR, chances, np.round(chances))
    rows = np.flatnonzero((p > 0) & (p < 1))
    outcomes = (np.arange(1 << len(rows))[:, None] >> np.arange(len(rows))) & 1
    words = np.abs(outcomes @ sizes[rows] - sizes[rows] @ p[rows])
    p[rows] = outcomes[np.argmin(words + np.abs(outcomes.sum(axis=1) - p[rows].sum()))]
    return p


def settle(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fly and land one whole source; documents spread over all sizes are left for the landing."""
    late = np.unique(np.linspace(0, len(sizes) - 1, LANDING_ROWS).astype(int))
    early = np.setdiff1d(np.arange(len(sizes)), late)
    p = chances.copy()
    p[early] = fly(sizes[early], chances[early], rng)
    return land(sizes, p)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size, docs and target of every source in ``sizes`` (source, size).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total size; what a source would get above ``most`` times its size is
    shared again among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    sources = dense_sequence(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sources = materialize(sources.select("source", "source_size", "docs", weight.alias("weight"),
                                         (F.col("source_size") * float(most)).alias("ceiling")))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = F.col("ceiling") <= F.col("weight") * level
        row = sources.agg(F.count_if(capped).alias("full"), F.sum(F.when(capped, F.col("ceiling"))).alias("fixed"),
                          F.sum(F.when(~capped, F.col("weight"))).alias("open")).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (total - (row["fixed"] or 0.0)) / row["open"]
    return sources.select("source", "source_size", "docs", F.least("ceiling", F.col("weight") * level).alias("target"))


def _pass(rows: DataFrame) -> DataFrame:
    """One pass of flights over ``rows``; sources that fit one block also land."""
    def pass_block(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        sizes = group["size"].to_numpy(np.float64)
        name = f"{group['source'].iloc[0]}/{group['block'].iloc[0]}/{len(group)}"
        move = settle if group["blocks"].iloc[0] == 1 else fly
        group["chance"] = move(sizes, group["chance"].to_numpy(), np.random.default_rng(zlib.crc32(name.encode())))
        return group

    return rows.groupBy("source", "block").applyInPandas(pass_block, rows.schema)


def plan_mixture(docs: DataFrame, block_rows: int = BLOCK_ROWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken.

    ``docs`` needs doc_id, text and source; of its other columns only those named in ``keep`` are returned.  size counts the text's words
    between ASCII white space (null: 0).  No document is taken more than three
    times.  Reruns on the same rows agree; an empty table gives no rows.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = materialize(docs.select("doc_id", "source", *keep, size.alias("size")))
    targets = source_targets(sized)
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.*", "t.source_size", "t.target", "t.docs", due.alias("due")))
    rows = rows.withColumn("whole", F.floor(F.col("due") + _NEAR)).withColumn(
        "chance", F.greatest(F.col("due") - F.col("whole"), F.lit(0.0))).drop("due")
    settled = []
    while True:
        blocks = F.ceil(F.col("docs") / block_rows)
        rows = rows.withColumn("blocks", blocks).withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "size", F.lit(len(settled))), "blocks"))
        flown = materialize(_pass(rows))
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(flown.where(~is_open))
        rows = flown.where(is_open)
        if not rows.take(1):
            break
        left = rows.groupBy(F.col("source").alias("s")).agg(F.count(F.lit(1)).alias("n"))
        rows = (rows.join(left, F.col("source").eqNullSafe(F.col("s")))
                .withColumn("docs", F.col("n")).drop("s", "n"))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    copies = (F.col("whole") + F.col("chance")).cast("int")
    return (out.withColumn("copies", copies).withColumn("taken", F.col("size") * copies)
            .drop("whole", "chance", "blocks", "block", "docs"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`plan_mixture` takes it, with the same columns."""
    docs = stored(docs)
    name = unused_name(docs)
    located = with_locator(docs, name)
    plan = plan_mixture(located.select("doc_id", "text", "source", F.col(name).alias(LOCATOR)), keep=(LOCATOR,))
    copies = plan.where("copies > 0").select(F.col(LOCATOR).alias(name), F.sequence(F.lit(1), "copies").alias(f"{name}_copies"))
    taken = located.join(copies, name).withColumn(f"{name}_copy", F.explode(f"{name}_copies"))
    return taken.select(*[f"`{c}`" for c in docs.columns])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all stored documents: doc_id, size, source_size, target and the words taken of each."""
    return plan_mixture(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
