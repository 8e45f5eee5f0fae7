"""Jobs on customers and the log that tells of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import audit, customers as C, sales as S
from shopflow.plans import duck, sales
from shopflow.plans.events import cleaned
from shopflow.sources import tables


def message_loss_audit(spark: SparkSession, root: str) -> DataFrame:
    """Offsets missing from each topic partition, which a stream that tolerates data loss does not report."""
    return audit.offset_gaps(tables.messages(spark, root))


def revenue_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue by the outside site that led to the visit in which the order was placed."""
    return C.revenue_by_source(cleaned(spark, root, *C.SOURCE_FIELDS))


def customer_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer with activity, contact and order history."""
    return C.customer_dimension(cleaned(spark, root, *C.CUSTOMER_FIELDS), S.order_totals(sales.lines(spark, root))).select(
        "customer", "first_seen", "last_seen", "devices", "email_address", "store_id", "orders", "first_order_date", "last_order_date")


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Items that visitors put into the cart last and did not order, with their e-mail address."""
    return C.abandoned_carts(cleaned(spark, root, *C.CART_FIELDS))


# DuckDB statements of the results above, over the tables registered as views.

OFFSET_GAPS_SQL = """
WITH g AS (SELECT topic, "partition", "offset", lag("offset") OVER w AS before, lag("timestamp") OVER w AS time
           FROM shop_messages WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")),
l AS (SELECT *, "offset" - before - 1 AS n FROM g)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       CAST(COALESCE(sum(n), 0) AS BIGINT) AS missing, count(*) FILTER (WHERE n > 0) AS gaps, COALESCE(max(n), 0) AS longest_gap,
       arg_max(timezone('UTC', time), (n, -before)) FILTER (WHERE n > 0) AS last_before_gap
FROM l GROUP BY ALL
"""

_HOST = "lower(NULLIF(regexp_extract({0}, '^(?i)https?://(?:[^@/?#]*@)?(\\[[^\\]]*\\]|[^:/?#]*)', 1), ''))"

REVENUE_BY_SOURCE_SQL = f"""
WITH {sales._ORDER_LINES_CTE},
hit AS (SELECT "partition", "offset", {duck.clean_text("device_id")} AS device_id, {duck.event_time(duck.integer("time_stamp"))} AS et,
               {_HOST.format(duck.clean_text("referrer_url"))} AS referrer, {_HOST.format(duck.clean_text("current_url"))} AS own FROM msg),
gap AS (SELECT *, CASE WHEN lag(et) OVER w IS NULL OR et - lag(et) OVER w > INTERVAL 1800 SECOND THEN 1 ELSE 0 END AS opens
        FROM hit WHERE device_id IS NOT NULL WINDOW w AS (PARTITION BY device_id ORDER BY et, "partition", "offset")),
visit AS (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY et, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS n FROM gap),
led AS (SELECT "partition", "offset", first_value(CASE WHEN referrer IS DISTINCT FROM own THEN referrer END)
               OVER (PARTITION BY device_id, n ORDER BY et, "partition", "offset") AS source FROM visit)
SELECT currency, source, count(DISTINCT order_id) AS orders, CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM lines LEFT JOIN led USING ("partition", "offset") GROUP BY ALL
"""

_PEOPLE_CTE = f"""person AS (
  SELECT "partition", "offset", {duck.event_time(duck.integer("time_stamp"))} AS et, {duck.clean_text("device_id")} AS device_id,
         COALESCE({duck.clean_text("user_id_db")}, {duck.clean_text("device_id")}) AS customer, {duck.clean_text("store_id")} AS store_id,
         NULLIF(lower({duck.strip(duck.clean_text("email_address"))}), '') AS email, {duck.clean_text("collection")} AS collection,
         {duck.integer("order_id")} AS order_id, {duck.clean_cart()} AS cart FROM msg)"""

CUSTOMER_DIMENSION_SQL = f"""
WITH {sales._ORDER_LINES_CTE}, {_PEOPLE_CTE},
ordered AS (SELECT customer, count(DISTINCT order_id) AS orders, min(order_date) AS first_order_date, max(order_date) AS last_order_date
            FROM lines GROUP BY customer)
SELECT customer, min(et) AS first_seen, max(et) AS last_seen, count(DISTINCT device_id) AS devices,
       arg_max(email, (et, "partition", "offset")) FILTER (WHERE email IS NOT NULL) AS email_address,
       arg_max(store_id, (et, "partition", "offset")) FILTER (WHERE store_id IS NOT NULL) AS store_id,
       COALESCE(any_value(orders), 0) AS orders, any_value(first_order_date) AS first_order_date, any_value(last_order_date) AS last_order_date
FROM person LEFT JOIN ordered USING (customer) WHERE customer IS NOT NULL GROUP BY customer
"""

ABANDONED_CARTS_SQL = f"""
WITH {duck.MESSAGES_CTE}, {_PEOPLE_CTE},
mail AS (SELECT device_id, arg_max(email, (et, "partition", "offset")) FILTER (WHERE email IS NOT NULL) AS email_address,
                max(et) FILTER (WHERE order_id IS NOT NULL) AS last_order FROM person GROUP BY device_id),
cart AS (SELECT device_id, et, cart FROM person WHERE device_id IS NOT NULL AND collection = 'add_cart' AND cart IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY et DESC, "partition" DESC, "offset" DESC) = 1),
item AS (SELECT device_id, et, unnest(cart) AS i, CAST(generate_subscripts(cart, 1) - 1 AS INTEGER) AS pos FROM cart)
SELECT device_id, pos, et AS cart_time, i.product_id AS product_id, i.amount AS amount, i.price AS price, email_address
FROM item JOIN mail USING (device_id) WHERE last_order IS NULL OR last_order < et
"""
