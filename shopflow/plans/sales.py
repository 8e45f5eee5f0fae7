"""Sales jobs: order lines, enrichment and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.operators import agents as A
from shopflow.operators import catalog as C
from shopflow.operators import sales as S
from shopflow.plans import duck, geo
from shopflow.plans.agents import rules
from shopflow.plans.events import cleaned
from shopflow.plans.geo import locate_events
from shopflow.sources import tables


def lines(spark: SparkSession, root: str, detailed: bool = False) -> DataFrame:
    return S.order_lines(cleaned(spark, root, *(S.DETAILED_LINE_FIELDS if detailed else S.LINE_FIELDS)), detailed=detailed)


def silver_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed order lines: one per cart item of each order's first message."""
    return lines(spark, root).select(*S.SILVER_COLUMNS)


def enrich(detailed: DataFrame, catalog: DataFrame, ranges: DataFrame, agent_rules: list[A.Rule]) -> DataFrame:
    """Add product name, place and device attributes to detailed order lines; row count unchanged."""
    names = C.current_products(catalog).select(F.col("product_id").alias("_pid"), "product_name")
    with_names = (detailed.withColumn("_pid", F.col("product_id").cast("bigint"))
                  .join(names, "_pid", "left").drop("_pid"))
    located = locate_events(with_names, ranges, with_names.columns)
    classified = A.classify(located, agent_rules)
    return classified.withColumn("device_class", A.device_class(classified))


def silver_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with product name, place and device attributes; row count unchanged."""
    return enrich(lines(spark, root, detailed=True), tables.catalog(spark, root), tables.ip_ranges(spark, root),
                  rules(spark, root)).select(*S.ENRICHED_COLUMNS)


def gold_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and units per currency per day, with all-days totals."""
    return S.daily_sales(lines(spark, root))


def gold_sales_overview(spark: SparkSession, root: str) -> DataFrame:
    """Headline sales figures per currency."""
    return S.sales_overview(lines(spark, root))


def gold_new_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers acquired per day."""
    return S.new_customers(lines(spark, root))


def gold_geo_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders by country, region and city with subtotals, per currency."""
    detailed = lines(spark, root, detailed=True)
    located = locate_events(detailed, tables.ip_ranges(spark, root), ["currency", "revenue", "order_id"])
    return S.geo_revenue(located)


def gold_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 products per currency by revenue."""
    return S.top_products(lines(spark, root), C.current_products(tables.catalog(spark, root)), 20)


def gold_option_preference(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per chosen material and gemstone."""
    return S.option_preference(lines(spark, root, detailed=True))


def gold_device_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders by device class and browser, per currency."""
    detailed = lines(spark, root, detailed=True)
    c = A.classify(detailed, rules(spark, root))
    return S.device_revenue(c.withColumn("device_class", A.device_class(c)))


def price_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Order-line prices that are missing or unreadable, per store and currency."""
    return S.price_report(lines(spark, root, detailed=True))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with customer, day, store, payment, currency, lines, units and value."""
    return S.order_totals(lines(spark, root)).select(
        "order_id", "customer", "order_date", "store_id", "is_paypal", "currency", "lines", "units",
        "revenue", "mixed_currency")


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Views, option picks, cart additions and ordered units per product."""
    clean = cleaned(spark, root, *S.LINE_FIELDS, "product_id", "collection")
    return S.product_funnel(clean, S.order_lines(clean))


def co_purchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought together in at least two orders."""
    return S.co_purchase_pairs(cleaned(spark, root, "order_id", "cart_products"), 2)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and upper quantiles of order value per currency."""
    return S.order_value_quantiles(S.order_totals(lines(spark, root)))


def approx_top_viewed_products(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The most viewed products with their view counts.

    Counting is one map-side combined aggregation (at most one row per product per task), and
    the top n are taken per partition before a final merge, so the answer is exact at the cost
    of an estimate.
    """
    from shopflow.functions.text import digits_to_bigint
    from pyspark.sql import Window
    views = (cleaned(spark, root, "collection", "product_id").where(F.col("collection") == "view_item")
             .select(digits_to_bigint(F.col("product_id")).alias("product_id"))
             .where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("views")))
    top = views.orderBy(F.desc("views"), F.asc("product_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("views"), F.asc("product_id")))
    return top.select(rank.cast("int").alias("rank"), "product_id", "views")


# DuckDB statements of the results above, over the tables registered as views.

_ORDER_LINES_CTE = f"""{duck.MESSAGES_CTE},
ev AS (SELECT "partition", "offset", "timestamp", {duck.integer("order_id")} AS order_id,
              {duck.integer("time_stamp")} AS ts, {duck.clean_text("user_id_db")} AS user_id_db,
              {duck.clean_text("device_id")} AS device_id, {duck.clean_text("store_id")} AS store_id,
              {duck.clean_text("currency")} AS currency, {duck.boolean("is_paypal")} AS is_paypal,
              {duck.clean_cart()} AS cart
       FROM msg),
o AS (SELECT * FROM ev WHERE order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", "partition", "offset") = 1),
x AS (SELECT o.*, unnest(cart) AS item, CAST(generate_subscripts(cart, 1) - 1 AS INTEGER) AS pos FROM o),
lines AS (
  SELECT order_id, pos, "partition", "offset", {duck.event_time()} AS event_time,
         CAST({duck.event_time()} AS DATE) AS order_date, COALESCE(user_id_db, device_id) AS customer, store_id,
         item.product_id AS product_id, item.amount AS amount,
         COALESCE({duck.currency("item.currency")}, {duck.currency("currency")}) AS currency,
         {duck.price("item.price")} AS price,
         TRY_CAST({duck.price("item.price")} * item.amount AS DECIMAL(18,2)) AS revenue,
         is_paypal, item.price AS price_text, item.option AS options
  FROM x)"""

ORDER_LINES_SQL = f"""
WITH {_ORDER_LINES_CTE}
SELECT order_id, pos, "partition", "offset", event_time, order_date, customer, store_id, product_id, amount,
       currency, price, revenue, is_paypal
FROM lines
"""

DAILY_SALES_SQL = f"""
WITH {_ORDER_LINES_CTE}
SELECT currency, order_date, TRY_CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) AS orders, CAST(COALESCE(sum(amount), 0) AS BIGINT) AS units
FROM lines GROUP BY GROUPING SETS ((currency, order_date), (currency))
"""

SALES_OVERVIEW_SQL = f"""
WITH {_ORDER_LINES_CTE}
SELECT currency, TRY_CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer) AS customers,
       TRY_CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2))::DOUBLE / count(DISTINCT order_id) AS avg_order_value,
       count(DISTINCT order_id) FILTER (WHERE is_paypal) AS paypal_orders
FROM lines GROUP BY currency
"""

NEW_CUSTOMERS_SQL = f"""
WITH {_ORDER_LINES_CTE},
f AS (SELECT customer, min(order_date) AS first_day FROM lines WHERE customer IS NOT NULL GROUP BY customer)
SELECT l.order_date, count(DISTINCT l.customer) AS customers,
       count(DISTINCT l.customer) FILTER (WHERE l.order_date = f.first_day) AS new_customers
FROM lines l LEFT JOIN f USING (customer) GROUP BY l.order_date
"""

OPTION_PREFERENCE_SQL = f"""
WITH {_ORDER_LINES_CTE},
opt AS (SELECT currency, amount, revenue, unnest(options) AS o FROM lines),
lab AS (SELECT currency, amount, revenue, lower({duck.strip("o.option_label")}) AS option_label,
               lower({duck.strip("o.value_label")}) AS value_label FROM opt)
SELECT currency, option_label, value_label, count(*) AS lines, CAST(COALESCE(sum(amount), 0) AS BIGINT) AS units,
       TRY_CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM lab WHERE option_label <> '' AND value_label <> ''
GROUP BY ALL
"""

PRICE_REPORT_SQL = f"""
WITH {_ORDER_LINES_CTE}
SELECT store_id, currency, count(*) AS lines, count(*) FILTER (WHERE price_text IS NULL) AS missing,
       count(*) FILTER (WHERE price_text IS NOT NULL AND price IS NULL) AS unreadable
FROM lines GROUP BY ALL
"""

ORDER_TOTALS_SQL = f"""
WITH {_ORDER_LINES_CTE}
SELECT order_id, any_value(customer) AS customer, any_value(order_date) AS order_date,
       any_value(store_id) AS store_id, any_value(is_paypal) AS is_paypal, min(currency) AS currency,
       count(*) AS lines, CAST(COALESCE(sum(amount), 0) AS BIGINT) AS units,
       TRY_CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT currency) > 1 AS mixed_currency
FROM lines GROUP BY order_id
"""

CO_PURCHASE_PAIRS_SQL = f"""
WITH {_ORDER_LINES_CTE},
p AS (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM p a JOIN p b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 2
"""

PRODUCT_FUNNEL_SQL = f"""
WITH {_ORDER_LINES_CTE},
e AS (SELECT {duck.clean_text("collection")} AS collection, {duck.clean_text("product_id")} AS top_id,
             {duck.clean_cart()} AS cart FROM msg),
v AS (SELECT CASE WHEN regexp_full_match(top_id, '[0-9]+') THEN TRY_CAST(top_id AS BIGINT) END AS product_id,
             collection FROM e WHERE collection IN ('view_item', 'pick_option')),
c AS (SELECT CASE WHEN regexp_full_match(CAST(i.product_id AS VARCHAR), '[0-9]+') THEN CAST(i.product_id AS BIGINT) END
             AS product_id FROM (SELECT unnest(cart) AS i FROM e WHERE collection = 'add_cart')),
u AS (SELECT product_id, CASE WHEN collection = 'view_item' THEN 1 ELSE 0 END AS views,
             CASE WHEN collection = 'pick_option' THEN 1 ELSE 0 END AS option_picks, 0 AS cart_adds, 0 AS ordered_units FROM v
      UNION ALL SELECT product_id, 0, 0, 1, 0 FROM c
      UNION ALL SELECT CASE WHEN product_id >= 0 THEN CAST(product_id AS BIGINT) END, 0, 0, 0, COALESCE(amount, 0)
      FROM lines),
t AS (SELECT product_id, sum(views)::BIGINT AS views, sum(option_picks)::BIGINT AS option_picks,
             sum(cart_adds)::BIGINT AS cart_adds, sum(ordered_units)::BIGINT AS ordered_units
      FROM u WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT * FROM t WHERE views + option_picks + cart_adds + ordered_units <> 0
"""

TOP_PRODUCTS_SQL = f"""
WITH {_ORDER_LINES_CTE},
names AS (SELECT product_id, max(CASE WHEN product_name <> '' THEN product_name END) AS product_name
          FROM product_catalog GROUP BY product_id),
p AS (SELECT currency, product_id, TRY_CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
             CAST(COALESCE(sum(amount), 0) AS BIGINT) AS units, count(DISTINCT order_date) AS selling_days
      FROM lines WHERE product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY currency ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
      FROM p QUALIFY rank <= 20)
SELECT r.currency, r.rank, r.product_id, n.product_name, r.revenue, r.units, r.selling_days,
       r.units / r.selling_days AS units_per_day
FROM r LEFT JOIN names n ON n.product_id = CAST(r.product_id AS BIGINT)
"""

VIEW_LEADERS_SQL = f"""
WITH {duck.MESSAGES_CTE},
e AS (SELECT {duck.clean_text("collection")} AS collection, {duck.clean_text("product_id")} AS top_id FROM msg),
v AS (SELECT CASE WHEN regexp_full_match(top_id, '[0-9]+') THEN TRY_CAST(top_id AS BIGINT) END AS product_id
      FROM e WHERE collection = 'view_item'),
c AS (SELECT product_id, count(*) AS views FROM v WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank, product_id, views
FROM c QUALIFY rank <= 20
"""

# Order lines with place, device attributes and product name, for the enrichment and summaries.
_ENRICHED_CTE = f"""{_ORDER_LINES_CTE},
oa AS (SELECT * FROM (SELECT "timestamp", "partition", "offset", {duck.integer("order_id")} AS order_id,
                              {duck.text("user_agent")} AS ua, {duck.strip(duck.clean_text("ip"))} AS ip FROM msg)
       WHERE order_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", "partition", "offset") = 1),
num AS (SELECT order_id, ua, CASE WHEN regexp_full_match(ip, '{geo._OCTET}\\.{geo._OCTET}\\.{geo._OCTET}\\.{geo._OCTET}')
               THEN split_part(ip, '.', 1)::BIGINT * 16777216 + split_part(ip, '.', 2)::BIGINT * 65536
                  + split_part(ip, '.', 3)::BIGINT * 256 + split_part(ip, '.', 4)::BIGINT END AS number FROM oa),
cand AS ({geo._CANDIDATES.format(where="")}),
place AS (SELECT num.order_id, num.ua,
                 CASE WHEN num.number <= cand.ip_to THEN cand.country_name END AS country,
                 CASE WHEN num.number <= cand.ip_to THEN cand.region_name END AS region,
                 CASE WHEN num.number <= cand.ip_to THEN cand.city_name END AS city
          FROM num ASOF LEFT JOIN cand ON num.number >= cand.ip_from),
r AS (SELECT DISTINCT ON (facet, priority) * FROM agent_rules ORDER BY facet, priority),
win AS (SELECT p.order_id, r.facet, arg_min(r.family, r.priority) AS family, arg_min(r.device_class, r.priority) AS device_class
        FROM place p JOIN r ON p.ua IS NOT NULL AND p.ua <> '' AND regexp_matches(p.ua, r.pattern) GROUP BY ALL),
dev AS (SELECT p.order_id, p.country, p.region, p.city,
               CASE WHEN p.ua <> '' THEN COALESCE(b.family, 'Other') END AS browser_family,
               CASE WHEN p.ua <> '' THEN COALESCE(o.family, 'Other') END AS os_family,
               CASE d.device_class WHEN 'bot' THEN 'bot' WHEN 'tablet' THEN 'tablet' WHEN 'mobile' THEN 'mobile'
                    WHEN 'pc' THEN 'pc' ELSE 'other' END AS device_class
        FROM place p
        LEFT JOIN win b ON b.order_id = p.order_id AND b.facet = 'browser'
        LEFT JOIN win o ON o.order_id = p.order_id AND o.facet = 'os'
        LEFT JOIN win d ON d.order_id = p.order_id AND d.facet = 'device'),
names AS (SELECT product_id, max(CASE WHEN product_name <> '' THEN product_name END) AS product_name
          FROM product_catalog GROUP BY product_id),
enriched AS (SELECT l.*, n.product_name, dev.country, dev.region, dev.city, dev.device_class, dev.browser_family,
                    dev.os_family
             FROM lines l JOIN dev USING (order_id) LEFT JOIN names n ON n.product_id = CAST(l.product_id AS BIGINT))"""

ENRICHED_LINES_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT order_id, pos, product_id, currency, revenue, product_name, country, region, city, device_class,
       browser_family, os_family
FROM enriched
"""

GEO_REVENUE_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT currency, CAST(3 - grouping(country) - grouping(region) - grouping(city) AS INTEGER) AS level,
       country, region, city, TRY_CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) AS orders
FROM enriched
GROUP BY GROUPING SETS ((currency, country, region, city), (currency, country, region), (currency, country), (currency))
"""

DEVICE_REVENUE_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT currency, device_class, browser_family, TRY_CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) AS orders
FROM enriched GROUP BY ALL
"""

DAY_SALES_SQL = f"""
WITH {_ORDER_LINES_CTE}
SELECT currency, order_date, TRY_CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) AS orders, CAST(COALESCE(sum(amount), 0) AS BIGINT) AS units
FROM lines GROUP BY currency, order_date
"""
