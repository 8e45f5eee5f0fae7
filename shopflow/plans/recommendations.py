"""Jobs on product recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import recommendations as R
from shopflow.plans import agents, duck, events, sales
from shopflow.plans.events import cleaned
from shopflow.session import ensure_checkpoint_dir


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The ten products to recommend on each product's page: those that the same visitors came across.

    Devices that ever declared a bot are left out, since crawlers visit everything.
    """
    ensure_checkpoint_dir(spark)
    mentions = events.mentions(spark, root, "device_id")
    bots = agents.classified(spark, root, "device_id").where("is_bot AND device_id IS NOT NULL").select("device_id").distinct()
    return R.similar_products(mentions, bots)


def recommendation_sales(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, units and revenue per currency and recommendation slot that led to the product."""
    return R.recommendation_sales(cleaned(spark, root, *R.SALES_FIELDS))


# DuckDB statements of the results above, over the tables registered as views.

SIMILAR_PRODUCTS_SQL = f"""
WITH bot AS (WITH {agents._CLASSIFIED_CTE} SELECT DISTINCT device_id FROM classified WHERE is_bot AND device_id IS NOT NULL),
device AS (WITH {duck.MESSAGES_CTE} SELECT "partition", "offset", {duck.clean_text("device_id")} AS device_id FROM msg),
mention AS (WITH {events._MENTIONS_CTE} SELECT "partition", "offset", product_id FROM readable WHERE product_id IS NOT NULL),
visit AS (SELECT DISTINCT device_id, product_id FROM mention JOIN device USING ("partition", "offset")
          WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM bot)),
n AS (SELECT product_id, count(*) AS n FROM visit GROUP BY product_id),
pair AS (SELECT a.product_id, b.product_id AS recommended_id, count(*) AS shared
         FROM visit a JOIN visit b ON a.device_id = b.device_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id, CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY shared * shared / o.n DESC, recommended_id) AS INTEGER) AS rank,
       recommended_id, shared, shared / sqrt(t.n * o.n) AS similarity
FROM pair p JOIN n t ON t.product_id = p.product_id JOIN n o ON o.product_id = recommended_id
QUALIFY rank <= 10
"""

RECOMMENDATION_SALES_SQL = f"""
WITH {sales._ORDER_LINES_CTE},
hit AS (SELECT "partition", "offset", {duck.clean_text("device_id")} AS device_id, {duck.event_time(duck.integer("time_stamp"))} AS et,
               {duck.clean_text("collection")} AS collection, {duck.clean_text("recommendation_product_id")} AS clicked,
               {duck.integer("recommendation_clicked_position")} AS position FROM msg),
click AS (SELECT *, CASE WHEN regexp_full_match(clicked, '[0-9]+') THEN TRY_CAST(clicked AS BIGINT) END AS product_id
          FROM hit WHERE collection = 'reco_clicked'),
led AS (SELECT l.order_id, l.pos, l.currency, l.amount, l.revenue, c.et IS NOT NULL AS recommended, c.position
        FROM lines l JOIN hit h USING ("partition", "offset")
        LEFT JOIN click c ON c.device_id = h.device_id AND c.product_id = l.product_id AND c.et <= l.event_time
        QUALIFY row_number() OVER (PARTITION BY l.order_id, l.pos ORDER BY c.et DESC NULLS LAST, c."partition" DESC, c."offset" DESC) = 1)
SELECT currency, recommended, position, count(*) AS lines, CAST(COALESCE(sum(amount), 0) AS BIGINT) AS units,
       CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM led GROUP BY ALL
"""
