"""How a chain of document filters interacts, for every order of the filters.

Each document is reduced to a mask with one bit per filter that it fails, and
documents are counted per part and mask.  A recursive query then extends filter
prefixes by every unused letter.  It carries the bits applied so far and joins
the mask counts, so each level yields the figures of its step.  An order's step
is one of these prefixes, and its figures are shared by all orders that begin
with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.ranking import materialize

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKS = "[#$%&*|]"
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: ``cells`` holds one row per part with its mask counts, {letters} the filters' letters in bit order.
_PREFIXES = """
WITH RECURSIVE prefixes (part, filters, applied, step, letter, kept, removed, redundant, unique_fails, good_lost,
                         toxic_lost) AS (
  SELECT part, '', 0, 0, '', 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
  UNION ALL
  SELECT part, concat(filters, letter), applied | bit, step + 1, letter,
         aggregate(filter(masks, m -> m.mask & (applied | bit) = 0), 0L, (n, m) -> n + m.docs),
         aggregate(here, 0L, (n, m) -> n + m.docs),
         aggregate(filter(masks, m -> m.mask & bit != 0 AND m.mask & applied != 0), 0L, (n, m) -> n + m.docs),
         aggregate(filter(masks, m -> m.mask = bit), 0L, (n, m) -> n + m.docs),
         aggregate(here, 0L, (n, m) -> n + m.good),
         aggregate(here, 0L, (n, m) -> n + m.toxic)
  FROM (SELECT extended.part, filters, applied, step, masks, shiftleft(1, place) AS bit,
               substr('{letters}', place + 1, 1) AS letter,
               filter(masks, m -> m.mask & shiftleft(1, place) != 0 AND m.mask & applied = 0) AS here
        FROM (SELECT part, filters, applied, step,
                     explode(filter(sequence(0, length('{letters}') - 1), p -> applied & shiftleft(1, p) = 0)) AS place
              FROM prefixes) AS extended
        JOIN {cells} AS counted ON extended.part = counted.part)
)
SELECT * FROM prefixes WHERE step > 0
"""


@contextmanager
def _unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """A recursion yields a fixed number of rows per part, so their total isn't limited."""
    before = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.unset(_ROW_LIMIT) if before is None else spark.conf.set(_ROW_LIMIT, before)


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions that need only the text: few words, repeated words, capitals and marks."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), "")
    count, capitals = F.size(words), F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": count < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * count,
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(MARKS),
    }


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, good, toxic of every document; bits 0 to 4 stand for the filters A to E.

    E fails texts that a smaller doc_id holds too.  A row with a null doc_id
    never fails E and has no labels; a null text counts as empty, a null source
    as an empty part.  Labels that occur more than once for a document are
    joined: one positive label is enough.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << place).otherwise(0) for place, fails in enumerate(text_failures(text).values())]
    narrow = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), sum(bits[1:], bits[0]).alias("mask")))
    first = narrow.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Joined by text and doc_id together, the copies of one text spread over all tasks.
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return narrow.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left").select(
        "part", (F.col("mask") + F.when(copy, 16).otherwise(0)).alias("mask"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])


def order_effects(masks: DataFrame, letters: str) -> DataFrame:
    """Per part, order of the filters ``letters`` and step, what that step removes.

    ``masks`` has one row per document: part, mask (bit i set: fails filter i),
    good and toxic.  ``shapley`` is what the step's filter removes, summed over
    all orders.  An empty table gives no rows.
    """
    spark = masks.sparkSession
    cells = materialize(masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
        .groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("masks")))
    with _unlimited_recursion(spark):
        steps = materialize(spark.sql(_PREFIXES.replace("{letters}", letters), cells=cells))
    orders = steps.where(F.col("step") == len(letters)).select(
        "part", F.col("filters").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    placed = orders.withColumn("filters", F.expr("left(filter_order, step)")).join(steps.drop("step"), ["part", "filters"])
    shares = placed.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return placed.join(shares, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five text filters on all stored documents, per source and order."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return order_effects(failure_masks(docs, labels), "ABCDE")
