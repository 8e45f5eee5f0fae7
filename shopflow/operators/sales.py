"""Order lines and the sales summaries built on them.

An order is the earliest message carrying its ``order_id`` (producer re-sends repeat it); its
cleaned cart gives one line per item. Prices are text in the shop's locales and are read with
``parse_price``. Revenue is summed as decimal, never as floating point, and always per currency,
since the events carry no exchange rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopflow.functions.days import utc_day
from shopflow.functions.price import parse_price
from shopflow.functions.text import digits_to_bigint, strip_unicode

MONEY = "decimal(18,2)"
ORDER_FIELDS = ["partition", "offset", "timestamp", "time_stamp", "user_id_db", "device_id", "store_id",
                "currency", "is_paypal", "cart_products", "ip", "user_agent"]
# Event fields that order lines are read from; the second list adds those of detailed lines.
LINE_FIELDS = ["order_id", "time_stamp", "user_id_db", "device_id", "store_id", "currency", "is_paypal", "cart_products"]
DETAILED_LINE_FIELDS = [*LINE_FIELDS, "ip", "user_agent"]


def _currency(col: Column) -> Column:
    c = F.upper(strip_unicode(col))
    return F.when(c != "", c)


def first_copy_of_orders(clean: DataFrame) -> DataFrame:
    """One row per ``order_id``: the message with the earliest timestamp, then lowest partition and
    offset. ``min_by`` combines map-side, so a repeated order costs one row per map task."""
    fields = [c for c in ORDER_FIELDS if c in clean.columns]
    first = F.min_by(F.struct(*fields), F.struct("timestamp", "partition", "offset"))
    return (clean.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(first.alias("m"))
            .select("order_id", "m.*"))


def order_lines(clean: DataFrame, detailed: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Typed order lines: one per item of each order's cleaned cart.

    ``detailed`` keeps the item's price text, its option list and the ordering event's address
    and agent, which the enrichment and reporting jobs need. ``keep`` names further event fields to keep.
    """
    return lines_of_orders(first_copy_of_orders(clean), detailed, keep)


def lines_of_orders(orders: DataFrame, detailed: bool = False, keep: list[str] | None = None) -> DataFrame:
    """The lines of orders that are already reduced to one message each."""
    event_time = F.coalesce(F.timestamp_seconds(F.col("time_stamp")), F.col("timestamp"))
    price = parse_price(F.col("item.price"))
    amount = F.col("item.amount")
    exploded = orders.select("*", F.posexplode("cart_products").alias("pos", "item"))
    cols = [
        "order_id", F.col("pos").cast("int").alias("pos"), "partition", "offset",
        event_time.alias("event_time"), utc_day(event_time).alias("order_date"),
        F.coalesce("user_id_db", "device_id").alias("customer"), "store_id",
        F.col("item.product_id").alias("product_id"), amount.alias("amount"),
        F.coalesce(_currency(F.col("item.currency")), _currency(F.col("currency"))).alias("currency"),
        price.alias("price"),
        (price * amount).try_cast(MONEY).alias("revenue"),
        "is_paypal",
    ]
    if detailed:
        cols += [F.col("item.price").alias("price_text"), F.col("item.option").alias("options"),
                 "ip", "user_agent", "device_id"]
    return exploded.select(*cols, *(keep or []))


ENRICHED_COLUMNS = ["order_id", "pos", "product_id", "currency", "revenue", "product_name", "country", "region", "city",
                    "device_class", "browser_family", "os_family"]
SILVER_COLUMNS = ["order_id", "pos", "partition", "offset", "event_time", "order_date", "customer",
                  "store_id", "product_id", "amount", "currency", "price", "revenue", "is_paypal"]


def money_sum(col: str) -> Column:
    # A total beyond decimal(18,2) fails the job rather than going missing from a report.
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def daily_sales(lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per currency and day, plus an all-days row per currency
    (order_date null). A rollup computes both levels in one aggregation."""
    agg = (lines.rollup("currency", "order_date")
           .agg(money_sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("units"),
                F.grouping("currency").alias("_gc")))
    return agg.where(F.col("_gc") == 0).drop("_gc")


def sales_overview(lines: DataFrame) -> DataFrame:
    """Headline figures per currency."""
    agg = lines.groupBy("currency").agg(
        money_sum("revenue").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer").alias("customers"),
        F.count_distinct(F.when(F.col("is_paypal"), F.col("order_id"))).alias("paypal_orders"))
    return agg.select("currency", "revenue", "orders", "customers",
                      (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
                      "paypal_orders")


def new_customers(lines: DataFrame) -> DataFrame:
    """Customers ordering per day and those whose first order falls on that day."""
    per_day = lines.where(F.col("customer").isNotNull()).select("customer", "order_date").distinct()
    first = per_day.groupBy("customer").agg(F.min("order_date").alias("first_day"))
    days = lines.select("order_date").distinct()
    counted = (per_day.join(first, "customer")
               .groupBy("order_date")
               .agg(F.count(F.lit(1)).alias("customers"),
                    F.count(F.when(F.col("order_date") == F.col("first_day"), 1)).alias("new_customers")))
    return (days.join(counted, "order_date", "left")
            .select("order_date", F.coalesce("customers", F.lit(0)).alias("customers"),
                    F.coalesce("new_customers", F.lit(0)).alias("new_customers")))


def geo_revenue(located_lines: DataFrame) -> DataFrame:
    """Revenue and orders by country, region and city with subtotals (levels 3..0), per currency."""
    agg = (located_lines.rollup("currency", "country", "region", "city")
           .agg(money_sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"),
                F.grouping("currency").alias("_g0"), F.grouping("country").alias("_g1"),
                F.grouping("region").alias("_g2"), F.grouping("city").alias("_g3")))
    level = (F.lit(3) - F.col("_g1") - F.col("_g2") - F.col("_g3")).cast("int")
    return (agg.where(F.col("_g0") == 0)
            .select("currency", level.alias("level"), "country", "region", "city", "revenue", "orders"))


def top_products(lines: DataFrame, names: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products per currency by revenue (ties by id), with units and units per day.

    The rank filter lets Spark cut each currency to ``n`` rows per partition before the final
    shuffle, so a currency holding most of the sales is never sorted whole in one task.
    """
    per_product = (lines.where(F.col("product_id").isNotNull())
                   .groupBy("currency", "product_id")
                   .agg(money_sum("revenue").alias("revenue"),
                        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("units"),
                        F.count_distinct("order_date").alias("selling_days")))
    w = Window.partitionBy("currency").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    named = (ranked.withColumn("_id", F.col("product_id").cast("bigint"))
             .join(names.select(F.col("product_id").alias("_id"), "product_name"), "_id", "left"))
    return named.select("currency", F.col("rank").cast("int").alias("rank"), "product_id", "product_name",
                        "revenue", "units", "selling_days",
                        (F.col("units") / F.col("selling_days")).alias("units_per_day"))


def device_revenue(classified_lines: DataFrame) -> DataFrame:
    """Revenue and orders by device class and browser, per currency."""
    return classified_lines.groupBy("currency", "device_class", "browser_family").agg(
        money_sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"))


def option_preference(detailed_lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per chosen cart option (label and value, trimmed, lower-cased)."""
    opts = detailed_lines.select("currency", "amount", "revenue", F.explode("options").alias("o"))
    label = F.lower(strip_unicode(F.col("o.option_label")))
    value = F.lower(strip_unicode(F.col("o.value_label")))
    return (opts.select("currency", "amount", "revenue", label.alias("option_label"), value.alias("value_label"))
            .where((F.col("option_label") != "") & (F.col("value_label") != ""))
            .groupBy("currency", "option_label", "value_label")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("units"),
                 money_sum("revenue").alias("revenue")))


def price_report(detailed_lines: DataFrame) -> DataFrame:
    """Order lines per store and currency whose price is missing or unreadable."""
    return detailed_lines.groupBy("store_id", "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("price_text").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("price_text").isNotNull() & F.col("price").isNull(), 1)).alias("unreadable"))


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: its customer, day, store, payment, currency, lines, units and value."""
    return lines.groupBy("order_id").agg(
        F.first("customer").alias("customer"), F.first("order_date").alias("order_date"),
        F.first("store_id").alias("store_id"), F.first("is_paypal").alias("is_paypal"),
        F.min("currency").alias("currency"), F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("units"),
        money_sum("revenue").alias("revenue"),
        (F.count_distinct("currency") > 1).alias("mixed_currency"))


def product_funnel(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Views, option picks, cart additions and ordered units per product id.

    Every id is read the way product mentions read them: its decimal text, digits only. Views,
    picks and cart additions come from one pass over the events (each event generates its
    counted items), so the payloads are parsed once for them.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    top_id = digits_to_bigint(F.col("product_id"))
    collection = F.col("collection")
    page_item = F.array(F.struct(top_id.alias("product_id"),
                                 F.when(collection == "view_item", one).otherwise(zero).alias("views"),
                                 F.when(collection == "pick_option", one).otherwise(zero).alias("option_picks"),
                                 zero.alias("cart_adds")))
    cart_items = F.transform("cart_products", lambda it: F.struct(
        digits_to_bigint(it["product_id"].cast("string")).alias("product_id"), zero.alias("views"),
        zero.alias("option_picks"), one.alias("cart_adds")))
    counted = (F.when(collection.isin("view_item", "pick_option"), page_item)
               .when(collection == "add_cart", cart_items))
    events = (clean.select(F.inline(counted))
              .withColumn("ordered_units", zero))
    ordered = lines.select(digits_to_bigint(F.col("product_id").cast("string")).alias("product_id"),
                           zero.alias("views"), zero.alias("option_picks"), zero.alias("cart_adds"),
                           F.coalesce(F.col("amount"), F.lit(0)).cast("long").alias("ordered_units"))
    all_rows = events.unionByName(ordered).where(F.col("product_id").isNotNull())
    agg = all_rows.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in
                                               ["views", "option_picks", "cart_adds", "ordered_units"]])
    return agg.where((F.col("views") + F.col("option_picks") + F.col("cart_adds") + F.col("ordered_units")) != 0)


def co_purchase_pairs(clean: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of distinct products bought in the same order, counted once per order.

    One side of the pairs is exploded before the other, so no row ever holds all pairs of a large
    cart; they are then counted with a map-side combined aggregation, without a self-join.
    """
    orders = first_copy_of_orders(clean)
    ids = F.array_distinct(F.filter(F.transform("cart_products", lambda it: it["product_id"]), lambda x: x.isNotNull()))
    return (orders.select(ids.alias("ids"))
            .select("ids", F.explode("ids").alias("product_a"))
            .select("product_a", F.explode(F.filter("ids", lambda b: b > F.col("product_a"))).alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def order_value_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Orders and approximate 50th, 90th and 99th percentiles of order value per currency."""
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (totals.groupBy("currency").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("currency", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
