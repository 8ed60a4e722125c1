"""Ordered all-or-nothing admission of requests against shared resources.

Requests apply one by one in request_id order.  A request claims amounts on
one or more resources (stock of a product, balance of an account, the
"still pending" state of an order, a payment reference).  It is accepted
only if every checked claim fits the level the resource has *after all
earlier accepted requests*; a refused request changes nothing.  Because a
refusal frees what it would have taken, one running sum is wrong (stock 5,
claims 4, 3, 1 give accept, refuse, accept), and baskets that touch several
products link the resources together.

The log is cut into blocks of consecutive requests with about the same number
of claims, and every block is scanned in request order, all blocks at once:

1. The level a resource has when a block begins lies between two bounds: what
   is settled counts fully, waiting claims only where they lower the lower or
   raise the upper bound.  These bounds come from sums per resource and block.
2. Within the block a request is accepted when all its claims (*legs*) fit at
   both bounds and refused when one fails at both.  Later requests see the
   decision at once.  A request that is neither widens the bounds and waits.
3. The next round has only the waiting requests, each with the level that all
   settled ones before it leave, in blocks of twice the size.

The first block of a round begins with equal bounds, so a round settles it
whole.  As blocks double, the number of rounds grows with the logarithm of the
waiting claims until a block holds ``MOST_LEGS``, which bounds a task's work.
It doesn't depend on how far apart request ids are, and the same code runs at
every size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.ranking import blocked_running_sums, id_blocks, materialize

AMOUNT = "decimal(38,2)"
# request_id of the opening leg that carries a resource's starting level
OPENING_ID = -(1 << 62)
BLOCK_LEGS, MOST_LEGS = 100_000, 3_200_000
_ZERO = Decimal(0)
_SCANNED = ["request_id", "accepted", "over", "block", "res", "net", "check", "base"]


def _combined(legs: DataFrame) -> DataFrame:
    """One leg per (request, resource): nets and checks summed."""
    return (legs.groupBy("request_id", "res")
            .agg(F.sum(F.col("net").cast(AMOUNT)).cast(AMOUNT).alias("net"),
                 F.sum(F.col("check").cast(AMOUNT)).cast(AMOUNT).alias("check")))


def _opening(levels: DataFrame) -> DataFrame:
    return (levels.groupBy("res").agg(F.sum(F.col("level").cast(AMOUNT)).cast(AMOUNT).alias("net"))
            .select(F.lit(OPENING_ID).cast("bigint").alias("request_id"), "res", "net"))


def _judge(most: Decimal | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Scan sorted legs block by block, one request at a time.

    Returns three kinds of rows: decisions (``accepted`` is set), the legs of
    requests that wait, with the accepted changes before them added to
    ``base``, and per block and resource (no ``request_id``) the accepted changes.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, request, legs, rows = None, None, [], []
        bounds: dict[str, list[Decimal]] = {}  # per resource: waiting changes at least and at most, accepted changes

        def settle() -> None:
            if not legs:
                return
            fits = room = True
            short = over = False
            for res, net, check, base in legs:
                low, high, _ = bounds[res]
                if check is not None:
                    short |= base + high + check < 0
                    fits &= base + low + check >= 0
                if most is not None and net > 0:
                    over |= base + low + net > most
                    room &= base + high + net <= most
            accepted = fits and room
            if accepted or short or fits and over:
                rows.append((request, accepted, over and not short, None, None, None, None, None))
            for res, net, check, base in legs:
                own = bounds[res]
                if accepted:
                    bounds[res] = [own[0] + net, own[1] + net, own[2] + net]
                elif not (short or fits and over):
                    rows.append((request, None, None, now, res, net, check, base + own[2]))
                    bounds[res] = [own[0] + min(net, _ZERO), own[1] + max(net, _ZERO), own[2]]

        def close() -> None:
            settle()
            legs.clear()
            rows.extend((None, None, None, now, res, own[2], None, None) for res, own in bounds.items())
            bounds.clear()

        for batch in batches:
            for rid, block, res, net, check, base, low, high in zip(*(batch[c] for c in batch.columns)):
                if block != now:
                    close()
                    now = block
                elif rid != request:
                    settle()
                    legs.clear()
                request = rid
                bounds.setdefault(res, [low, high, _ZERO])
                legs.append((res, net, check, base))
            yield _scanned(rows)
            rows.clear()
        close()
        yield _scanned(rows)
    return judge


def _scanned(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=_SCANNED, dtype=object)
    return table.astype({"request_id": "Int64", "accepted": "boolean", "over": "boolean", "block": "Int64"})


def _decide_round(live: DataFrame, most: Decimal | None) -> DataFrame:
    """One scan of all blocks of the waiting legs (see :func:`_judge`)."""
    zero = F.lit(0).cast(AMOUNT)
    sums = live.groupBy("res", "block").agg(F.sum(F.least("net", zero)).alias("down"), F.sum(F.greatest("net", zero)).alias("up"))
    earlier = Window.partitionBy("res").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bounds = sums.select("res", "block", *[F.coalesce(F.sum(c).over(earlier), zero).cast(AMOUNT).alias(b)
                                           for c, b in (("down", "low"), ("up", "high"))])
    legs = (live.join(bounds, ["res", "block"]).repartition("block").sortWithinPartitions("block", "request_id")
            .select("request_id", "block", "res", "net", "check", "base", "low", "high"))
    return legs.mapInPandas(_judge(most), f"request_id long, accepted boolean, over boolean, block int, res string, "
                                          f"net {AMOUNT}, check {AMOUNT}, base {AMOUNT}")


def _waiting(scanned: DataFrame) -> DataFrame:
    """The legs still to decide, with what the blocks before theirs have accepted added to ``base``."""
    earlier = Window.partitionBy("res").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (scanned.where("request_id is null")
              .select("res", "block", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("_before")))
    return (scanned.where("accepted is null and request_id is not null").join(before, ["res", "block"])
            .select("request_id", "res", "net", "check", (F.col("base") + F.col("_before")).cast(AMOUNT).alias("base")))


def admit_in_order(legs: DataFrame, levels: DataFrame, most: Decimal | None = None,
                   block_legs: int = BLOCK_LEGS) -> DataFrame:
    """Decide every request of ``legs``; returns (request_id, accepted, over).

    ``legs``: request_id, res (string), net (change the request makes to the
    resource if accepted), check (amount that must keep the level >= 0 at
    the moment of the request, or null for an unchecked leg).  Several legs
    of one request on one resource are combined (nets and checks summed), so
    a request's own debit is checked before its own credit applies.
    ``levels``: res, level - the starting level; resources absent start at 0.
    ``most`` is the highest level that a request may raise a resource to;
    ``over`` tells the requests that were refused only for that.
    Requests without legs are not in the result.
    """
    legs = _combined(legs)
    opening = _opening(levels).select("res", F.col("net").alias("base"))
    waiting = materialize(legs.join(opening, "res", "left").withColumn("base", F.coalesce("base", F.lit(0)).cast(AMOUNT)))
    rounds, size, count = [], block_legs, waiting.count()
    while count:
        live = materialize(waiting.repartitionByRange(-(-count // size), "request_id")
                           .withColumn("block", F.spark_partition_id()))
        scanned = materialize(_decide_round(live, most))
        rounds.append(scanned.where("accepted is not null").select("request_id", "accepted", "over"))
        count = scanned.where("accepted is null and request_id is not null").count()
        waiting, size = _waiting(scanned), min(2 * size, max(block_legs, MOST_LEGS))
    if not rounds:
        return legs.select("request_id", F.lit(True).alias("accepted"), F.lit(False).alias("over")).where("false")
    return reduce(DataFrame.unionByName, rounds)


def _accepted_nets(legs: DataFrame, decided: DataFrame) -> DataFrame:
    ok = decided.where("accepted").select("request_id")
    return _combined(legs.join(ok, "request_id", "left_semi")).select("request_id", "res", "net")


def levels_after(legs: DataFrame, decided: DataFrame, levels: DataFrame) -> DataFrame:
    """Level of each resource right before and after each accepted request.

    Returns (request_id, res, net, level_before, level_after) for the
    accepted requests' combined legs.
    """
    nets = materialize(_accepted_nets(legs, decided))
    named = levels.join(nets.select("res").distinct(), "res", "left_semi")
    rows = nets.unionByName(_opening(named).select("request_id", "res", "net"))
    id_lo, block = id_blocks(nets, "request_id")
    summed = blocked_running_sums(rows, "request_id", {"level_after": F.col("net")}, ["res"], id_lo, block)
    return (summed.where(F.col("request_id") != OPENING_ID)
            .withColumn("level_after", F.col("level_after").cast(AMOUNT))
            .withColumn("level_before", (F.col("level_after") - F.col("net")).cast(AMOUNT)))


def levels_before_requests(probes: DataFrame, decided: DataFrame, legs: DataFrame,
                           levels: DataFrame) -> DataFrame:
    """Level of a resource just before a request, for any (request_id, res).

    ``probes``: request_id, res (the request need not be accepted).  Used to
    explain refusals once decisions are final.
    """
    nets = _accepted_nets(legs, decided).withColumn("_probe", F.lit(1))
    p = (probes.select("request_id", "res").distinct()
         .select("request_id", "res", F.lit(0).cast(AMOUNT).alias("net"), F.lit(0).alias("_probe")))
    named = levels.join(p.select("res").distinct(), "res", "left_semi")
    opening = _opening(named).select("request_id", "res", "net", F.lit(1).alias("_probe"))
    rows = nets.join(p.select("res").distinct(), "res", "left_semi").unionByName(p).unionByName(opening)
    id_lo, block = id_blocks(p, "request_id")
    # a probe sorts before the leg of its own request: the level before it
    summed = blocked_running_sums(rows, "request_id", {"_cum": F.col("net")}, ["res"], id_lo, block,
                                  then=[F.col("_probe")])
    return (summed.where(F.col("_probe") == 0)
            .select("request_id", "res", F.col("_cum").cast(AMOUNT).alias("level_before")))
