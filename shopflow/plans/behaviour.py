"""Jobs on visitor behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import behaviour as BH
from shopflow.operators import bots
from shopflow.plans import duck
from shopflow.plans.agents import rules
from shopflow.plans.events import cleaned, parsed
from shopflow.session import ensure_checkpoint_dir


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits per device, split at more than 30 minutes of inactivity."""
    return BH.sessions(cleaned(spark, root, *BH.VISIT_FIELDS))


def session_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily visit figures: count, mean length, bounce and conversion rates."""
    return BH.session_metrics(BH.sessions(cleaned(spark, root, *BH.VISIT_FIELDS)))


def top_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent search terms."""
    return BH.top_search_terms(cleaned(spark, root, "key_search", "device_id"), 20)


def recommendation_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Recommendation click-through per slot position."""
    return BH.recommendation_ctr(cleaned(
        spark, root, "collection", "recommendation_product_position", "recommendation_clicked_position"))


def store_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Visitors, buyers and conversion per shop."""
    return BH.store_conversion(cleaned(spark, root, "store_id", "device_id", "order_id"))


def store_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel per shop: visiting, viewing, cart-adding and ordering devices."""
    return BH.store_funnel_daily(cleaned(spark, root, "time_stamp", "store_id", "device_id", "collection", "order_id"))


def referrer_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Visits by referring host."""
    return BH.referrer_breakdown(cleaned(spark, root, "referrer_url", "device_id", "order_id"))


def customer_identity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Devices grouped into customers through shared login ids and e-mail addresses."""
    ensure_checkpoint_dir(spark)
    return BH.identity_groups(cleaned(spark, root, "device_id", "user_id_db", "email_address"))


def bot_device_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Devices scored by a model of crawler behaviour learnt from agents that declare a bot."""
    ensure_checkpoint_dir(spark)
    return bots.score_devices(bots.device_features(parsed(spark, root, *bots.EVENT_FIELDS), rules(spark, root)).checkpoint())


# DuckDB statements of the results above, over the tables registered as views.

STORE_CONVERSION_SQL = f"""
WITH {duck.MESSAGES_CTE},
ev AS (SELECT {duck.clean_text("store_id")} AS store_id, {duck.clean_text("device_id")} AS device_id,
              {duck.integer("order_id")} AS order_id FROM msg)
SELECT store_id, count(*) AS events, count(DISTINCT device_id) AS visitors,
       count(DISTINCT device_id) FILTER (WHERE order_id IS NOT NULL) AS buyers,
       CASE WHEN count(DISTINCT device_id) > 0
            THEN (count(DISTINCT device_id) FILTER (WHERE order_id IS NOT NULL))::DOUBLE / count(DISTINCT device_id)
       END AS conversion
FROM ev GROUP BY store_id
"""

RECOMMENDATION_CTR_SQL = f"""
WITH {duck.MESSAGES_CTE},
ev AS (SELECT {duck.clean_text("collection")} AS collection,
              {duck.clean_text("recommendation_product_position")} AS shown_text,
              {duck.integer("recommendation_clicked_position")} AS clicked_position FROM msg),
r AS (
  SELECT CASE WHEN collection = 'reco_shown'
                   THEN CASE WHEN regexp_full_match(shown_text, '[0-9]+') THEN TRY_CAST(shown_text AS INTEGER) END
              ELSE clicked_position END AS position,
         collection = 'reco_shown' AS is_shown
  FROM ev WHERE collection IN ('reco_shown', 'reco_clicked'))
SELECT position, count(*) FILTER (WHERE is_shown) AS shown, count(*) FILTER (WHERE NOT is_shown) AS clicked,
       CASE WHEN count(*) FILTER (WHERE is_shown) > 0
            THEN (count(*) FILTER (WHERE NOT is_shown))::DOUBLE / count(*) FILTER (WHERE is_shown) END AS ctr
FROM r GROUP BY position
"""

TOP_SEARCH_TERMS_SQL = f"""
WITH {duck.MESSAGES_CTE},
ev AS (SELECT lower({duck.strip("regexp_replace(" + duck.clean_text("key_search") + ", '" + duck.WHITESPACE + "+', ' ', 'g')")}) AS term,
              {duck.clean_text("device_id")} AS device_id FROM msg),
c AS (SELECT term, count(*) AS searches, count(DISTINCT device_id) AS devices FROM ev
      WHERE term IS NOT NULL AND term <> '' GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, term) AS INTEGER) AS rank, term, searches, devices
FROM c QUALIFY rank <= 20
"""

REFERRER_HOSTS_SQL = f"""
WITH {duck.MESSAGES_CTE},
ev AS (SELECT {duck.clean_text("referrer_url")} AS ref, {duck.clean_text("device_id")} AS device_id,
              {duck.integer("order_id")} AS order_id FROM msg),
h AS (SELECT CASE WHEN regexp_matches(ref, '^(?i)https?://')
                   AND regexp_extract(ref, '^(?i)https?://(?:[^@/?#]*@)?(\\[[^\\]]*\\]|[^:/?#]*)', 1) <> ''
                  THEN lower(regexp_extract(ref, '^(?i)https?://(?:[^@/?#]*@)?(\\[[^\\]]*\\]|[^:/?#]*)', 1)) END AS host,
             device_id, order_id FROM ev)
SELECT host, count(*) AS events, count(DISTINCT device_id) AS devices, count(order_id) AS orders
FROM h GROUP BY host
"""

VISITS_SQL = f"""
WITH {duck.MESSAGES_CTE},
ev AS (SELECT "partition", "offset", "timestamp", {duck.integer("time_stamp")} AS ts,
              {duck.clean_text("device_id")} AS device_id, {duck.integer("order_id")} AS order_id FROM msg),
t AS (SELECT device_id, "partition", "offset", order_id, {duck.event_time()} AS et FROM ev WHERE device_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(et) OVER w IS NULL OR et - lag(et) OVER w > INTERVAL 1800 SECOND THEN 1 ELSE 0 END AS opens
      FROM t WINDOW w AS (PARTITION BY device_id ORDER BY et, "partition", "offset")),
s AS (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY et, "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index FROM g)
SELECT device_id, CAST(session_index AS INTEGER) AS session_index, min(et) AS "start", max(et) AS "end",
       count(*) AS events, count(order_id) AS orders
FROM s GROUP BY device_id, session_index
"""

VISIT_METRICS_SQL = f"""
WITH v AS ({VISITS_SQL})
SELECT CAST("start" AS DATE) AS day, count(*) AS sessions, avg(events::DOUBLE) AS avg_events,
       avg(CASE WHEN events = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate,
       avg(CASE WHEN orders > 0 THEN 1.0 ELSE 0.0 END) AS conversion_rate,
       avg(epoch_us("end") - epoch_us("start")) / 1000000.0 AS avg_seconds
FROM v GROUP BY ALL
"""

STORE_FUNNEL_SQL = f"""
WITH {duck.MESSAGES_CTE},
ev AS (SELECT "timestamp", {duck.integer("time_stamp")} AS ts, {duck.clean_text("store_id")} AS store_id,
              {duck.clean_text("device_id")} AS device_id, {duck.clean_text("collection")} AS collection,
              {duck.integer("order_id")} AS order_id FROM msg)
SELECT CAST({duck.event_time()} AS DATE) AS day, store_id, count(DISTINCT device_id) AS visitors,
       count(DISTINCT device_id) FILTER (WHERE collection = 'view_item') AS viewers,
       count(DISTINCT device_id) FILTER (WHERE collection = 'add_cart') AS cart_adders,
       count(DISTINCT device_id) FILTER (WHERE order_id IS NOT NULL) AS buyers,
       (count(DISTINCT device_id) FILTER (WHERE order_id IS NOT NULL))::DOUBLE / count(DISTINCT device_id) AS conversion
FROM ev WHERE device_id IS NOT NULL GROUP BY ALL
"""

IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {duck.MESSAGES_CTE},
ev AS (SELECT {duck.clean_text("device_id")} AS device_id, {duck.clean_text("user_id_db")} AS user_id_db,
              lower({duck.strip(duck.clean_text("email_address"))}) AS email FROM msg),
devices AS (SELECT DISTINCT device_id FROM ev WHERE device_id IS NOT NULL),
edges AS (SELECT DISTINCT device_id, 'u:' || user_id_db AS node FROM ev WHERE device_id IS NOT NULL AND user_id_db IS NOT NULL
          UNION SELECT DISTINCT device_id, 'e:' || email FROM ev WHERE device_id IS NOT NULL AND email <> ''),
links AS (SELECT DISTINCT a.device_id AS d1, b.device_id AS d2 FROM edges a JOIN edges b USING (node)),
reach(device_id, other) AS (
  SELECT device_id, device_id FROM devices
  UNION SELECT reach.device_id, links.d2 FROM reach JOIN links ON reach.other = links.d1),
label AS (SELECT device_id, min(other) AS identity FROM reach GROUP BY device_id)
SELECT device_id, identity, count(*) OVER (PARTITION BY identity) AS devices FROM label
"""
