"""Shop requests: place orders, settle payments and cancel orders as one batch.

The request log is applied in request_id order, and a refused request
changes nothing.  Every request kind is turned into *legs* on shared
resources, and :func:`tillbook.operators.admission.admit_in_order` decides
all of them together:

* ``s|<code>``  stock of a product; an order item takes quantity (checked),
  a cancellation or a declined payment gives the order's units back.
* ``p|<order>`` 1 while the order is PENDING; a payment needs it and ends it,
  a cancellation ends it too.
* ``o|<order>`` 1 while the order is PENDING or CONFIRMED; a cancellation
  needs it, a cancellation or a declined payment ends it.
* ``r|<reference>`` 1 while a payment reference is unused.

An order whose total doesn't fit its column is refused with TOTAL_LIMIT.

So a cancellation frees stock that a later basket may take, and the second
payment of an order is refused because the first one ended ``p|``.  Reasons
that depend on the state at the time of a request are worked out after the
decisions are fixed.

The n-th ORDER request owns the n-th order id after the largest stored one,
whether it is accepted or not.  Ids are therefore known before anything is
decided, and a later payment or cancellation can name an order placed in the
same log: the order's own request raises ``p|`` and ``o|`` from 0 to 1.  Each
run writes new tables below its own folder and never overwrites an input.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import MONEY, SUM_MONEY, blank, whole_positive_int
from tillbook.operators.admission import AMOUNT, admit_in_order, levels_after, levels_before_requests
from tillbook.operators.ranking import dense_sequence, materialize, running_sums
from tillbook.session import run_dir
from tillbook.sources.requests import ITEM_SCHEMA, typed_requests
from tillbook.sources.tables import Tables

SHOP_KINDS = ("ORDER", "PAY", "CANCEL")
OUTCOME_COLUMNS = ["request_id", "kind", "accepted", "reason", "order_id", "total", "payment_status",
                   "returned_units"]


MOST_UNITS = (1 << 31) - 1  # the largest stock a product can have
MOST_MONEY = Decimal("9999999999.99")  # the largest total an order can have


def _res(prefix: str, c) -> F.Column:
    return F.concat(F.lit(prefix), F.col(c).cast("string"))


def _leg(df: DataFrame, res, net, check) -> DataFrame:
    return df.select("request_id", res.alias("res"), net.cast(AMOUNT).alias("net"),
                     (check if check is not None else F.lit(None)).cast(AMOUNT).alias("check"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _products(tables) -> DataFrame:
    """One product per exact product_code (the lowest id if a code repeats), as one aggregate."""
    p = tables["products"].where(F.col("product_code").isNotNull())
    cols = [c for c in p.columns if c != "product_code"]
    first = p.groupBy("product_code").agg(F.min_by(F.struct(*cols), F.col("product_id")).alias("_p"))
    return first.select("product_code", "_p.*")


def _returnable_units(tables, products: DataFrame, named: DataFrame) -> DataFrame:
    """Units each of the ``named`` stored orders would give back per product: order_id, product_code, qty."""
    return (tables["order_lines"].where(F.col("quantity") > 0).join(named, "order_id", "left_semi")
            .join(products.select("product_code"), "product_code", "left_semi")
            .groupBy("order_id", "product_code").agg(F.sum("quantity").cast("bigint").alias("qty")))


# --- request screening ------------------------------------------------------------

def _screen_orders(tables, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(heads, items) of ORDER requests with their static reasons.

    Both come from one parsed copy (one row per item, or one itemless row
    per request), written once, so the JSON is parsed a single time.
    """
    top = tables["shop_orders"].agg(F.max("order_id")).first()[0] or 0
    o = dense_sequence(typed_requests(tables["requests"], "ORDER"), [F.col("request_id")], "_seq")
    o = o.withColumn("order_id", (F.lit(top) + F.col("_seq")).cast("bigint"))
    known = tables["customers"].select(F.col("customer_id").alias("_cid"), F.lit(True).alias("_known")).distinct()
    bad = (~F.col("readable") | F.col("customer_id").isNull()
           | (F.col("items").isNotNull() & F.json_array_length("items").isNull()))
    heads = (o.withColumn("_cid", F.col("customer_id").try_cast("bigint"))
             .join(known, "_cid", "left")
             .select("request_id", "submitted_at", "order_id", F.col("_cid").alias("customer_id"), "items",
                     F.when(bad, "BAD_PAYLOAD").when(F.col("_known").isNull(), "UNKNOWN_CUSTOMER")
                     .alias("head_reason")))
    # each item is read on its own, so one that isn't an object spoils only itself
    basket = F.when(F.col("head_reason").isNull(), F.transform(
        F.from_json("items", "array<string>"), lambda item: F.from_json(item, ITEM_SCHEMA)))
    parsed = materialize(heads.select("request_id", "submitted_at", "order_id", "customer_id", "head_reason",
                                      F.posexplode_outer(basket).alias("pos", "item")))
    p = products.select(F.col("product_code").alias("code"), "product_id", "status", "unit_price")
    items = (parsed.where(F.col("pos").isNotNull())
             .select("request_id", "submitted_at", "order_id", "pos", F.col("item.code").alias("code"),
                     whole_positive_int(F.col("item.quantity")).alias("qty"))
             .join(p, "code", "left")
             .withColumn("item_reason",
                         F.when(F.col("qty").isNull(), "BAD_QUANTITY")
                         .when(F.col("product_id").isNull(), "UNKNOWN_PRODUCT")
                         .when(~F.coalesce(F.col("status") == "ACTIVE", F.lit(False)), "INACTIVE_PRODUCT")))
    heads = (parsed.where(F.col("pos").isNull() | (F.col("pos") == 0))
             .select("request_id", "submitted_at", "order_id", "customer_id", "head_reason"))
    return heads, items


NEW_ORDERS = "order_id bigint, born bigint, total_amount decimal(38,2)"


def _new_orders(clean: DataFrame) -> DataFrame:
    """Orders that this log may create: order_id, born (the request that places it) and total_amount."""
    return clean.select("order_id", F.col("request_id").alias("born"), F.col("total").alias("total_amount"))


def _screen_order_state(requests: DataFrame, kind: str, orders: DataFrame) -> DataFrame:
    """PAY or CANCEL requests joined to the order they name, with the reasons that no decision changes.

    ``born`` is the request that places the order, null for a stored one; an
    order is unknown to requests before that one.
    """
    r = requests.where(F.col("asks") == kind).join(orders, "order_id", "left")
    unknown = F.col("_known").isNull() | (F.col("born") > F.col("request_id"))
    head = F.when(~F.col("readable"), "BAD_PAYLOAD").when(unknown, "UNKNOWN_ORDER")
    late = F.when(F.col("total_amount") <= 0, "ZERO_TOTAL").when(blank("method"), "NO_METHOD")
    return r.withColumn("head_reason", head).withColumn("late_reason", late).drop("_known")


# --- the batch ------------------------------------------------------------------

def apply_shop_requests_of(tables, out_dir: str, kinds=SHOP_KINDS) -> DataFrame:
    """Apply the shop requests of ``kinds`` in one request_id order.

    Writes below ``out_dir``: outcomes, products (new stock), stock_movements,
    the new rows of the append-only tables (``shop_orders_added``,
    ``order_lines_added``, ``payments_added``) and, when statuses changed,
    ``shop_orders_changed``: the changed orders with their new status, which
    replace the stored rows with the same order_id.  Returns the outcomes
    read back.
    """
    spark = tables["products"].sparkSession
    products = _products(tables)
    legs, levels, parts = [], [], {}

    stock_levels = products.select(_res("s|", "product_code").alias("res"),
                                   F.col("stock").cast(AMOUNT).alias("level"))
    levels.append(stock_levels)
    placed = spark.createDataFrame([], NEW_ORDERS)
    placed_units = spark.createDataFrame([], "order_id bigint, product_code string, qty bigint")

    if "ORDER" in kinds:
        heads, items = _screen_orders(tables, products)
        items = materialize(items)
        baskets = items.groupBy("request_id").agg(
            F.min(F.when(F.col("item_reason").isNotNull(), F.struct("pos", "item_reason"))).alias("_b"),
            F.struct((F.max("pos") + 1).alias("pos"), F.lit("TOTAL_LIMIT").alias("item_reason")).alias("_limit"),
            F.sum(F.col("qty") * F.col("unit_price")).alias("_total"), F.count(F.lit(1)).alias("_n"))
        first_bad = F.coalesce("_b", F.when(F.col("_total") > MOST_MONEY, F.col("_limit")))
        # every later step reads a basket's first bad item, size and total from this copy
        cand = materialize(
            heads.where(F.col("head_reason").isNull()).join(baskets.withColumn("_b", first_bad), "request_id", "left")
            .select(*heads.columns, F.col("_b.pos").alias("bad_pos"), F.col("_b.item_reason").alias("bad_reason"),
                    F.coalesce("_n", F.lit(0)).alias("n_items"),
                    F.when(F.col("_b").isNull(), F.coalesce("_total", F.lit(0))).cast(SUM_MONEY).alias("total")))
        clean = cand.where(F.col("bad_pos").isNull())
        clean_items = items.join(clean.select("request_id"), "request_id", "left_semi")
        legs.append(_leg(clean_items, _res("s|", "code"), -F.col("qty"), -F.col("qty")))
        parts["ORDER"] = (heads, items, cand)
        placed = _new_orders(clean)
        # a quantity that no stock can hold is never accepted, so it returns nothing
        placed_units = (clean_items.where(F.col("qty") <= MOST_UNITS)
                        .groupBy("order_id", F.col("code").alias("product_code"))
                        .agg(F.sum("qty").cast("bigint").alias("qty")))

    order_kinds = [k for k in ("PAY", "CANCEL") if k in kinds]
    if order_kinds:
        asked = materialize(_union([
            typed_requests(tables["requests"], k).withColumn("order_id", F.col("order_id").try_cast("bigint"))
            .select("request_id", "submitted_at", "readable", "order_id", F.lit(k).alias("asks"),
                    *[(F.col(c) if k == "PAY" else F.lit(None)).cast(t).alias(c)
                      for c, t in (("method", "string"), ("reference", "string"), ("approved", "boolean"))])
            for k in order_kinds]))
        # stored tables are first reduced to the orders that requests name
        named = asked.where(F.col("order_id").isNotNull()).select("order_id").distinct()
        placed = materialize(placed.join(named, "order_id", "left_semi"))
        units = materialize(_returnable_units(tables, products, named)
                            .unionByName(placed_units.join(named, "order_id", "left_semi")))
        stored = (tables["shop_orders"].join(named, "order_id", "left_semi")
                  .select("order_id", F.lit(None).cast("bigint").alias("born"),
                          F.col("total_amount").cast(SUM_MONEY).alias("total_amount"),
                          F.col("status").alias("order_status")))
        orders = materialize(stored.unionByName(placed.withColumn("order_status", F.lit("PENDING")))
                             .withColumn("_known", F.lit(True)))
        legs += [_leg(placed.withColumnRenamed("born", "request_id"), _res(r, "order_id"), F.lit(1), None)
                 for r in ("p|", "o|")]
        found = orders.where(F.col("born").isNull()).select("order_id", "order_status").distinct()
        levels += [found.select(_res(r, "order_id").alias("res"),
                                F.when(F.col("order_status").isin(*open_in), 1).otherwise(0).cast(AMOUNT).alias("level"))
                   for r, open_in in (("p|", ["PENDING"]), ("o|", ["PENDING", "CONFIRMED"]))]

    for kind in order_kinds:
        parts[kind] = r = materialize(_screen_order_state(asked, kind, orders))
        ok = r.where(F.col("head_reason").isNull())
        if kind == "PAY":
            ok = ok.where(F.col("late_reason").isNull())
            declined = ok.where(~F.coalesce(F.col("approved"), F.lit(False)))
            legs += [_leg(ok, _res("p|", "order_id"), F.lit(-1), F.lit(-1)),
                     _leg(ok.where(F.col("reference").isNotNull()), _res("r|", "reference"), F.lit(-1), F.lit(-1)),
                     _leg(declined, _res("o|", "order_id"), F.lit(-1), None),
                     _leg(declined.join(units, "order_id"), _res("s|", "product_code"), F.col("qty"), None)]
            refs = ok.where(F.col("reference").isNotNull()).select("reference").distinct()
            used = (tables["payments"].join(refs, "reference", "left_semi").select("reference").distinct()
                    .withColumn("_used", F.lit(True)))
            levels.append(refs.join(used, "reference", "left")
                          .select(_res("r|", "reference").alias("res"),
                                  F.when(F.col("_used").isNull(), 1).otherwise(0).cast(AMOUNT).alias("level")))
        else:
            legs += [_leg(ok, _res("o|", "order_id"), F.lit(-1), F.lit(-1)),
                     _leg(ok, _res("p|", "order_id"), F.lit(-1), None),
                     _leg(ok.join(units, "order_id"), _res("s|", "product_code"), F.col("qty"), None)]

    legs_df = materialize(_union(legs)) if legs else None
    levels_df = materialize(_union(levels))
    if legs_df is not None:
        decided = materialize(admit_in_order(legs_df, levels_df))
    else:
        decided = spark.createDataFrame([], "request_id long, accepted boolean, over boolean")
    after = materialize(levels_after(legs_df, decided, levels_df)) if legs_df is not None else None

    outcomes, new_orders, new_lines, new_payments, moves, status_changes = [], [], [], [], [], []

    if "ORDER" in kinds:
        heads, items, cand = parts["ORDER"]
        _orders_results(spark, tables, heads, items, cand, decided, after, legs_df, levels_df,
                        outcomes, new_orders, new_lines, moves)
    changers = []
    if "PAY" in kinds:
        r = parts["PAY"].join(decided, "request_id", "left")
        changers.append(r.where(F.col("accepted")).select(
            "request_id", "order_id", "submitted_at",
            F.when(F.coalesce(F.col("approved"), F.lit(False)), "CONFIRMED").otherwise("CANCELLED").alias("new_status")))
    if "CANCEL" in kinds:
        r = parts["CANCEL"].join(decided, "request_id", "left")
        changers.append(r.where(F.col("accepted")).select("request_id", "order_id", "submitted_at",
                                                          F.lit("CANCELLED").alias("new_status")))
    if changers:
        status_changes = materialize(_union(changers))
        first_change = status_changes.groupBy("order_id").agg(F.min("request_id").alias("_first_change"))
    if "PAY" in kinds:
        _pay_results(tables, parts["PAY"], decided, first_change, outcomes, new_payments)
    if "CANCEL" in kinds:
        _cancel_results(parts["CANCEL"], decided, units, outcomes)
    if changers:
        _return_moves(status_changes, units, after, moves)

    _union(outcomes).select(*OUTCOME_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/outcomes")
    _write_tables(tables, out_dir, products, decided, legs_df, new_orders, new_lines, new_payments, moves,
                  status_changes if changers else None)
    return spark.read.parquet(f"{out_dir}/outcomes")


def _orders_results(spark, tables, heads, items, cand, decided, after, legs_df, levels_df,
                    outcomes, new_orders, new_lines, moves) -> None:
    d = cand.join(decided, "request_id", "left")
    # baskets with nothing to check (empty or null) are accepted as they are
    clean = d.where(F.col("bad_pos").isNull()).withColumn("accepted", F.coalesce("accepted", F.lit(True)))
    accepted = clean.where("accepted").select("request_id", "submitted_at", "order_id", "customer_id", "n_items", "total")
    last_line = tables["order_lines"].agg(F.max("line_id")).first()[0] or 0
    # one ordered pass reserves each basket's block of line ids; an accepted basket
    # keeps every item, so its lines follow by basket position
    numbered = running_sums(accepted, [F.col("request_id")], {"_lines": F.col("n_items")})
    first_line = (F.lit(last_line) + F.col("_lines") - F.col("n_items")).cast("bigint")
    numbered = materialize(numbered.withColumn("_first_line", first_line).drop("_lines", "n_items"))
    acc_items = materialize(items.join(numbered.select("request_id", "_first_line"), "request_id")
                            .withColumn("line_id", (F.col("_first_line") + F.col("pos") + 1).cast("bigint"))
                            .drop("_first_line"))
    new_orders.append(numbered.select("order_id", "customer_id", F.col("submitted_at").alias("ordered_at"),
                                      F.lit("PENDING").alias("status"),
                                      F.col("total").cast(MONEY).alias("total_amount"),
                                      F.col("submitted_at").alias("updated_at")))
    new_lines.append(acc_items.select("line_id", "order_id", F.col("code").alias("product_code"),
                                      F.col("qty").cast("int").alias("quantity"), "unit_price",
                                      (F.col("qty") * F.col("unit_price")).cast(MONEY).alias("subtotal")))
    # stock before and after each accepted item, in basket order
    basket = Window.partitionBy("request_id", "code").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    lv = (after.where(F.col("res").startswith("s|"))
          .select("request_id", F.regexp_replace("res", r"^s\|", "").alias("code"), "level_before"))
    it = (acc_items.withColumn("_cum", F.sum("qty").over(basket))
          .join(lv.where(F.col("code").isNotNull()), ["request_id", "code"]))
    moves.append(it.select("request_id", "line_id", "order_id", F.col("code").alias("product_code"),
                           F.lit("OUTBOUND").alias("kind"), F.col("submitted_at").alias("moved_at"),
                           F.col("qty").cast("int").alias("quantity"),
                           (F.col("level_before") - F.col("_cum") + F.col("qty")).cast("bigint").alias("stock_before"),
                           (F.col("level_before") - F.col("_cum")).cast("bigint").alias("stock_after")))
    # reasons of refused baskets: the first failing item in basket order
    bad = d.where(F.col("bad_pos").isNotNull())
    early = items.join(bad.select("request_id", "bad_pos"), "request_id").where(F.col("pos") < F.col("bad_pos"))
    probes = early.select("request_id", _res("s|", "code").alias("res"))
    before = levels_before_requests(probes, decided, legs_df, levels_df) \
        .select("request_id", F.regexp_replace("res", r"^s\|", "").alias("code"), "level_before")
    short = (early.withColumn("_cum", F.sum(F.col("qty").cast(AMOUNT)).over(basket)).join(before, ["request_id", "code"])
             .where(F.col("level_before") - F.col("_cum") < 0).select("request_id").distinct()
             .withColumn("_short", F.lit(True)))
    reason = (F.when(F.col("head_reason").isNotNull(), F.col("head_reason"))
              .when(F.col("_short").isNotNull(), "NO_STOCK")
              .when(F.col("bad_reason").isNotNull(), F.col("bad_reason"))
              .when(~F.col("accepted"), "NO_STOCK"))
    res = (heads.drop("order_id").join(d.select("request_id", "bad_reason", "accepted"), "request_id", "left")
           .join(short, "request_id", "left")
           .withColumn("accepted", F.when(F.col("head_reason").isNotNull() | F.col("bad_reason").isNotNull(),
                                          F.lit(False)).otherwise(F.coalesce("accepted", F.lit(True))))
           .join(numbered.select("request_id", "order_id", "total"), "request_id", "left")
           .select("request_id", F.lit("ORDER").alias("kind"), "accepted", reason.alias("reason"), "order_id",
                   "total", F.lit(None).cast("string").alias("payment_status"),
                   F.lit(None).cast("bigint").alias("returned_units")))
    outcomes.append(res)


def _with_decisions(r: DataFrame, decided: DataFrame) -> DataFrame:
    """PAY or CANCEL requests with their own decision and whether the order they name came to exist."""
    placed = decided.select(F.col("request_id").alias("born"), F.col("accepted").alias("_placed"))
    return (r.join(decided, "request_id", "left").join(placed, "born", "left")
            .withColumn("exists", F.col("born").isNull() | F.coalesce("_placed", F.lit(False))).drop("_placed"))


def _pay_results(tables, r, decided, first_change, outcomes, new_payments) -> None:
    d = _with_decisions(r, decided).join(first_change, "order_id", "left")
    pending_before = ((F.col("order_status") == "PENDING")
                      & (F.col("_first_change").isNull() | (F.col("_first_change") >= F.col("request_id"))))
    status = F.when(F.coalesce(F.col("approved"), F.lit(False)), "APPROVED").otherwise("REJECTED")
    reason = (F.when(F.col("head_reason").isNotNull(), F.col("head_reason"))
              .when(~F.col("exists"), "UNKNOWN_ORDER")
              .when(~pending_before, "NOT_PENDING")
              .when(F.col("late_reason").isNotNull(), F.col("late_reason"))
              .when(~F.col("accepted"), "DUPLICATE_REFERENCE"))
    acc = F.coalesce(F.col("accepted"), F.lit(False))
    outcomes.append(d.select("request_id", F.lit("PAY").alias("kind"), acc.alias("accepted"),
                             F.when(~acc, reason).alias("reason"),
                             F.col("order_id"), F.lit(None).cast(SUM_MONEY).alias("total"),
                             F.when(acc, status).alias("payment_status"),
                             F.lit(None).cast("bigint").alias("returned_units")))
    ok = d.where(acc)
    max_pay = tables["payments"].agg(F.max("payment_id")).first()[0] or 0
    numbered = dense_sequence(ok.select("request_id", "order_id", "method", "total_amount", "submitted_at",
                                        "reference", status.alias("status")), [F.col("request_id")], "_seq")
    new_payments.append(numbered.select((F.lit(max_pay) + F.col("_seq")).cast("bigint").alias("payment_id"),
                                        "order_id", "method", F.col("total_amount").cast(MONEY).alias("amount"),
                                        F.col("submitted_at").alias("paid_at"), "status", "reference"))


def _cancel_results(r, decided, units, outcomes) -> None:
    returned = units.groupBy("order_id").agg(F.sum("qty").cast("bigint").alias("_units"))
    d = _with_decisions(r, decided).join(returned, "order_id", "left")
    acc = F.coalesce(F.col("accepted"), F.lit(False))
    reason = F.when(F.col("head_reason").isNotNull(), F.col("head_reason")) \
        .when(~F.col("exists"), "UNKNOWN_ORDER").otherwise("NOT_CANCELLABLE")
    outcomes.append(d.select("request_id", F.lit("CANCEL").alias("kind"), acc.alias("accepted"),
                             F.when(~acc, reason).alias("reason"), "order_id",
                             F.lit(None).cast(SUM_MONEY).alias("total"),
                             F.lit(None).cast("string").alias("payment_status"),
                             F.when(acc, F.coalesce("_units", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
                             .alias("returned_units")))


def _return_moves(changes, units, after, moves) -> None:
    """One RETURN movement per (accepted cancel or declined payment, product)."""
    returning = changes.where(F.col("new_status") == "CANCELLED")
    lv = (after.where(F.col("res").startswith("s|"))
          .select("request_id", F.regexp_replace("res", r"^s\|", "").alias("product_code"),
                  "level_before", "level_after"))
    rows = returning.join(units, "order_id").join(lv, ["request_id", "product_code"])
    moves.append(rows.select("request_id", F.lit(None).cast("bigint").alias("line_id"), "order_id",
                             "product_code", F.lit("RETURN").alias("kind"),
                             F.col("submitted_at").alias("moved_at"), F.col("qty").cast("int").alias("quantity"),
                             F.col("level_before").cast("bigint").alias("stock_before"),
                             F.col("level_after").cast("bigint").alias("stock_after")))


def _write_tables(tables, out_dir, products, decided, legs_df, new_orders, new_lines, new_payments, moves,
                  status_changes) -> None:
    orders = tables["shop_orders"]
    if status_changes is not None:
        # only the orders whose status changed, with their final status; readers replace
        # those rows of the stored table by order_id instead of this job copying every order
        last = (status_changes.groupBy("order_id")
                .agg(F.max(F.struct("request_id", "new_status", "submitted_at")).alias("_l"))
                .select("order_id", F.col("_l.new_status").alias("_status"), F.col("_l.submitted_at").alias("_at")))
        (orders.join(last, "order_id")
         .withColumn("status", F.col("_status")).withColumn("updated_at", F.col("_at"))
         .select(*orders.columns).write.mode("errorifexists").parquet(f"{out_dir}/shop_orders_changed"))
        new_orders = [o.join(last, "order_id", "left").withColumn("status", F.coalesce("_status", "status"))
                      .withColumn("updated_at", F.coalesce("_at", "updated_at")) for o in new_orders]
    # append-only tables get only their new rows; the stored table plus these is the new state
    for name, rows in (("shop_orders", new_orders), ("order_lines", new_lines), ("payments", new_payments)):
        if rows:
            cols = tables[name].columns
            _union([x.select(*cols) for x in rows]).write.mode("errorifexists").parquet(f"{out_dir}/{name}_added")
    stock_res = F.regexp_replace("res", r"^s\|", "")
    if legs_df is not None:
        net = (legs_df.join(decided.where("accepted").select("request_id"), "request_id", "left_semi")
               .where(F.col("res").startswith("s|"))
               .groupBy(stock_res.alias("product_code")).agg(F.sum("net").alias("_add")))
    else:
        net = products.select("product_code", F.lit(0).alias("_add")).where(F.lit(False))
    keep = products.select("product_id", F.lit(True).alias("_primary"))
    p = tables["products"]
    (p.join(keep, "product_id", "left").join(net, "product_code", "left")
     .withColumn("stock", F.when(F.col("_primary").isNotNull(),
                                 (F.col("stock") + F.coalesce("_add", F.lit(0))).cast("int")).otherwise(F.col("stock")))
     .select(*p.columns).write.mode("errorifexists").parquet(f"{out_dir}/products"))
    cols = ["request_id", "line_id", "order_id", "product_code", "kind", "moved_at", "quantity",
            "stock_before", "stock_after"]
    if moves:
        _union([m.select(*cols) for m in moves]).write.mode("errorifexists").parquet(f"{out_dir}/stock_movements")


# --- entry points --------------------------------------------------------------------

def _run(spark, data_dir, kinds, job, out_dir) -> DataFrame:
    return apply_shop_requests_of(Tables(spark, data_dir), out_dir or run_dir(spark, job), kinds)


def place_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply ORDER requests: admit whole baskets against live stock."""
    return (_run(spark, data_dir, ("ORDER",), "place_orders", out_dir)
            .select("request_id", "accepted", "reason", "order_id", "total"))


def settle_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply PAY requests: record attempts, confirm or cancel orders."""
    return (_run(spark, data_dir, ("PAY",), "settle_payments", out_dir)
            .select("request_id", "accepted", "reason", "payment_status"))


def cancel_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply CANCEL requests: cancel open orders and return their stock."""
    return (_run(spark, data_dir, ("CANCEL",), "cancel_orders", out_dir)
            .select("request_id", "accepted", "reason", "returned_units"))


def process_shop_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply ORDER, PAY and CANCEL requests together in one request_id order."""
    return _run(spark, data_dir, SHOP_KINDS, "process_shop_requests", out_dir)
