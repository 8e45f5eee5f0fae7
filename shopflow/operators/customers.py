"""Customers: what led them to order, who they are and what they left in the cart.

Events of a customer are never gathered: the latest value of a field is a map-side combined ``max_by``,
and visits are looked up through their time buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.functions.text import strip_unicode
from shopflow.operators import behaviour as BH
from shopflow.operators import sales as S

SOURCE_FIELDS = [*S.LINE_FIELDS, "referrer_url", "current_url"]
CUSTOMER_FIELDS = ["user_id_db", "device_id", "email_address", "store_id", "time_stamp"]
CART_FIELDS = ["device_id", "collection", "cart_products", "order_id", "email_address", "time_stamp"]


def outside_host() -> Column:
    """Host of an event's referring page, null when there is none or the page belongs to the same host."""
    referrer, own = BH.referrer_host(F.col("referrer_url")), BH.referrer_host(F.col("current_url"))
    return F.when(own.isNull() | (own != referrer), referrer)


def revenue_by_source(clean: DataFrame) -> DataFrame:
    """Orders and revenue per currency and the outside site that led to the ordering visit.

    A visit's source is the outside host of its first event. Order lines find their visit by device and
    time bucket, of which each belongs to one visit, so that orders are neither sorted nor compared with
    intervals. Orders without a device have no source.
    """
    visits = BH.visit_buckets(clean, entry=outside_host()).select("device_id", "bucket", F.col("entry").alias("source"))
    lines = S.order_lines(clean, keep=["device_id"]).withColumn("bucket", BH.time_bucket(F.unix_micros("event_time")))
    return (lines.join(visits, ["device_id", "bucket"], "left").groupBy("currency", "source")
            .agg(F.count_distinct("order_id").alias("orders"), S.money_sum("revenue").alias("revenue")))


def _email() -> Column:
    email = F.lower(strip_unicode(F.col("email_address")))
    return F.when(email != "", email)


def _latest(value: Column, when: Column | None = None) -> Column:
    """The value of the latest event that has one (or fulfils ``when``)."""
    return F.max_by(value, F.when(value.isNotNull() if when is None else when, F.struct("t", "partition", "offset")))


def customer_dimension(clean: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer with activity, contact and order history.

    A customer is a login id, or a device where an event has none. ``orders`` has one row per order
    (customer, order_date).
    """
    events = clean.select(F.coalesce("user_id_db", "device_id").alias("customer"), BH.event_time_col().alias("t"), "partition", "offset",
                          "device_id", "store_id", _email().alias("email_address")).where(F.col("customer").isNotNull())
    people = events.groupBy("customer").agg(
        F.min("t").alias("first_seen"), F.max("t").alias("last_seen"), F.count_distinct("device_id").alias("devices"),
        _latest(F.col("email_address")).alias("email_address"), _latest(F.col("store_id")).alias("store_id"))
    history = orders.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return people.join(history, "customer", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))


def abandoned_carts(clean: DataFrame) -> DataFrame:
    """Items of carts that a device filled last and did not order since, with the latest e-mail address.

    A device has at most one such cart, that of its latest addition. Any order at the same time or later
    means that it was not abandoned.
    """
    events = clean.where(F.col("device_id").isNotNull()).select(
        "device_id", BH.event_time_col().alias("t"), "partition", "offset", "cart_products", "order_id",
        _email().alias("email_address"), (F.col("collection") == "add_cart").alias("is_addition"))
    filled = F.col("is_addition") & F.col("cart_products").isNotNull()
    carts = events.groupBy("device_id").agg(
        _latest(F.struct(F.col("t").alias("time"), F.col("cart_products").alias("items")), filled).alias("cart"),
        F.max(F.when(F.col("order_id").isNotNull(), F.col("t"))).alias("last_order"), _latest(F.col("email_address")).alias("email_address"))
    return (carts.where(F.col("last_order").isNull() | (F.col("last_order") < F.col("cart.time")))
            .select("device_id", F.posexplode("cart.items").alias("pos", "item"), F.col("cart.time").alias("cart_time"), "email_address")
            .select("device_id", F.col("pos").cast("int").alias("pos"), "cart_time", "item.product_id", "item.amount", "item.price", "email_address"))
