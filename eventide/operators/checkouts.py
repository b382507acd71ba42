"""Checkout events, and the customer's record as it stood at each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions import times
from eventide.operators.sequences import carried, in_slices
from eventide.session import stage

CHECKOUT = "order.checkout"
# Milliseconds from year 1 to year 9999 fit into this many bits on either side of 1970.
TIME_BITS = 48


def customer_id_of(payload: Column) -> Column:
    """The payload's customer id; null unless it is only ASCII digits and fits."""
    text = payload["customer_id"]
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def checkouts(events: DataFrame) -> DataFrame:
    """Checkouts among ``events`` (``events.last_writes``), one row each. Values
    that can't be read are null."""
    payload = F.col("payload")
    return events.where(F.col("event_type") == CHECKOUT).select(
        "event_id", times.wall_clock(F.col("occurred_at")).alias("occurred_at"),
        customer_id_of(payload).alias("customer_id"),
        payload["amount"].try_cast("decimal(12,2)").alias("amount"), payload["currency"].alias("currency"))


def daily_drift(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Checkouts that applications reported against orders that the database
    recorded, per day and customer.

    ``changes`` are those of orders (``cdc_history.distinct_changes``); an order
    counts as it was created. Customers found on one side only are there too, and
    null is a customer of its own. Unreadable amounts count as nothing. Both sides
    are summed before they meet, so a very active customer doesn't fill one task.
    """
    order, money = F.col("row"), "decimal(22,2)"
    sold = sales.select(F.to_date("occurred_at").alias("day"), "customer_id", F.lit(1).alias("checkouts"),
                        F.col("amount").alias("checkout_amount"))
    ordered = changes.where("op = 'c'").select(
        times.utc_date(F.col("changed_at")).alias("day"), order["customer_id"].alias("customer_id"),
        F.lit(1).alias("orders"), order["amount"].alias("order_amount"))

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return (sold.unionByName(ordered, allowMissingColumns=True).groupBy("day", "customer_id")
            .agg(total("checkouts", "bigint"), total("checkout_amount", money),
                 total("orders", "bigint"), total("order_amount", money))
            .withColumn("amount_delta", (F.col("checkout_amount") - F.col("order_amount")).cast(money)))


def with_customers(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """``sales`` with ``customer_version`` and ``customer_status`` of the version
    that was valid at ``occurred_at`` (``valid_from <= occurred_at < valid_to``),
    the highest if there are several, nulls if there is none.

    Beginnings and ends of versions and the sales of a customer are put in order
    of time, and each sale takes the highest beginning or end before it. A
    beginning answers it. An end means that the row had been deleted; an earlier
    version can then fit only if clocks ran backwards, which ``_covering`` settles.
    """
    spark = sales.sparkSession
    versions = stage(spark, versions.where("id is not null").select(
        F.col("id").alias("customer_id"), "version", "status", "valid_from", "valid_to"), "versions")

    def turn(at: str, ended: bool):
        return F.struct(F.col(at).alias("at"), F.struct(
            (F.col("version") * 2 + int(ended)).alias("turn"), "version", "status").alias("state"))

    turns = (versions.select("customer_id", F.inline(F.array(turn("valid_from", False), turn("valid_to", True))))
             .where("at is not null").withColumn("sold", F.lit(0)))
    asked = sales.select("customer_id", F.col("occurred_at").cast("timestamp").alias("at"), F.lit(1).alias("sold"),
                         F.struct(*[c for c in sales.columns if c != "customer_id"]).alias("sale"))
    order = ["at", "sold"]
    rows = in_slices(turns.unionByName(asked, allowMissingColumns=True), ["customer_id"], order)
    found = carried(rows, ["customer_id"], order, most={"newest": F.col("state")}).where("sold = 1")
    found = stage(spark, found.select("customer_id", "sale.*", F.col("newest.turn").alias("turn"),
                                      F.col("newest.version").alias("customer_version"),
                                      F.col("newest.status").alias("customer_status")), "sales")
    deleted = F.coalesce(F.col("turn") % 2 == 1, F.lit(False))
    gone = found.where(deleted).select(*sales.columns)
    return found.where(~deleted).select(*sales.columns, "customer_version", "customer_status").unionByName(
        _covering(gone, versions))


def _covering(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """``sales`` with the highest version whose period covers them.

    A period is cut into blocks of 1, 2, 4, ... milliseconds at multiples of their
    length, at most two of each. A sale lies in one block of every length, so an
    equality join finds its versions, and a block needs only its highest one.
    """
    versions = versions.join(sales.select("customer_id").distinct(), "customer_id", "left_semi")
    lowest, levels = 1 << TIME_BITS, f"sequence(0, {TIME_BITS + 1})"

    def place(c: str) -> Column:  # whole milliseconds, rounded up
        return F.ceil(F.unix_micros(F.col(c).cast("timestamp")) / F.lit(1000)) + F.lit(lowest)

    spans = versions.select("customer_id", F.struct("version", "status").alias("state"), place("valid_from").alias("lo"),
                            F.coalesce(place("valid_to"), F.lit(2 * lowest)).alias("hi")).where("lo < hi")
    cut = F.expr(f"""flatten(transform({levels}, k -> transform(filter(array(
        struct(shiftright(lo + shiftleft(1L, k) - 1, k) as block, shiftright(lo + shiftleft(1L, k) - 1, k) % 2 = 1 as own),
        struct(shiftright(hi, k) - 1 as block, shiftright(hi, k) % 2 = 1 as own)),
        b -> b.own and shiftright(lo + shiftleft(1L, k) - 1, k) < shiftright(hi, k)),
        b -> struct(k as level, b.block as block))))""")
    best = (spans.select("customer_id", "state", F.inline(cut))
            .groupBy("customer_id", "level", "block").agg(F.max("state").alias("state")))
    points = (sales.select("event_id", "customer_id", place("occurred_at").alias("p"))
              .select("event_id", "customer_id", F.inline(F.expr(
                  f"transform({levels}, k -> struct(k as level, shiftright(p, k) as block))"))))
    found = (points.join(best, ["customer_id", "level", "block"])
             .groupBy("event_id").agg(F.max("state").alias("state")))
    return sales.join(found, "event_id", "left").select(
        *[F.col(c) for c in sales.columns], F.col("state.version").alias("customer_version"),
        F.col("state.status").alias("customer_status"))
