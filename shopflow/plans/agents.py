"""Jobs classifying user agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.functions.days import utc_day
from shopflow.operators import agents as A
from shopflow.operators import behaviour as BH
from shopflow.plans import duck
from shopflow.plans.events import parsed
from shopflow.schemas import AGENT_ATTRIBUTES
from shopflow.sources import tables


def rules(spark: SparkSession, root: str) -> list[A.Rule]:
    return A.load_rules(tables.agent_rules(spark, root))


def classified(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Messages with their agent attributes and the other named event fields."""
    return A.classify(parsed(spark, root, "user_agent", *fields), rules(spark, root))


def ua_enrich(spark: SparkSession, root: str) -> DataFrame:
    """The twelve agent attributes of every message."""
    return classified(spark, root).select("partition", "offset", "user_agent", *AGENT_ATTRIBUTES)


def ua_rows(spark: SparkSession, root: str) -> DataFrame:
    """One agent row per message with an agent: MD5 key, raw string and attributes."""
    return A.agent_rows(classified(spark, root))


def user_agent_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct agent string with its attributes and number of events."""
    return A.agent_dimension(parsed(spark, root, "user_agent"), rules(spark, root))


def bot_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Per day: events, events from bot agents and their share."""
    c = classified(spark, root, "time_stamp")
    return (c.groupBy(utc_day(BH.event_time_col()).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("is_bot"), 1)).alias("bot_events"))
            .withColumn("share", F.col("bot_events") / F.col("events")))


def device_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Events and devices per device class, browser and operating system."""
    c = classified(spark, root, "device_id")
    return BH.traffic_by(c.withColumn("device_class", A.device_class(c)), "device_class", "browser_family", "os_family")


# DuckDB statements of the results above, over the tables registered as views. For each facet
# the matching rule with the smallest priority wins; the patterns mean the same in RE2.

_CLASSIFIED_CTE = f"""{duck.MESSAGES_CTE},
ev AS (SELECT "partition", "offset", "timestamp", {duck.text("user_agent")} AS ua,
              {duck.text("device_id")} AS device_id, {duck.integer("time_stamp")} AS ts FROM msg),
r AS (SELECT DISTINCT ON (facet, priority) * FROM agent_rules ORDER BY facet, priority),
w AS (SELECT e."partition", e."offset", r.facet, min(r.priority) AS priority
      FROM ev e JOIN r ON e.ua IS NOT NULL AND e.ua <> '' AND regexp_matches(e.ua, r.pattern)
      GROUP BY ALL),
win AS (SELECT w."partition", w."offset", w.facet, r.pattern, r.family, r.brand, r.device_class, r.touch
        FROM w JOIN r USING (facet, priority)),
classified AS (
  SELECT e."partition", e."offset", e."timestamp", e.ts, e.device_id, e.ua AS user_agent,
         CASE WHEN e.ua <> '' THEN COALESCE(b.family, 'Other') END AS browser_family,
         CASE WHEN b.pattern IS NOT NULL THEN regexp_extract(e.ua, b.pattern, 1) END AS browser_version,
         CASE WHEN e.ua <> '' THEN COALESCE(o.family, 'Other') END AS os_family,
         CASE WHEN o.pattern IS NOT NULL THEN replace(regexp_extract(e.ua, o.pattern, 1), '_', '.') END AS os_version,
         CASE WHEN e.ua <> '' THEN COALESCE(d.family, 'Other') END AS device_family,
         d.brand AS device_brand,
         CASE WHEN d.pattern IS NOT NULL THEN regexp_extract(e.ua, d.pattern, 1) END AS device_model,
         COALESCE(d.device_class = 'mobile', false) AS is_mobile,
         COALESCE(d.device_class = 'tablet', false) AS is_tablet,
         COALESCE(d.touch, false) AS is_touch_capable,
         COALESCE(d.device_class = 'pc', false) AS is_pc,
         COALESCE(d.device_class = 'bot', false) AS is_bot
  FROM ev e
  LEFT JOIN win b ON b."partition" = e."partition" AND b."offset" = e."offset" AND b.facet = 'browser'
  LEFT JOIN win o ON o."partition" = e."partition" AND o."offset" = e."offset" AND o.facet = 'os'
  LEFT JOIN win d ON d."partition" = e."partition" AND d."offset" = e."offset" AND d.facet = 'device')"""

_ATTRS = ("browser_family, browser_version, os_family, os_version, device_family, device_brand, device_model, "
          "is_mobile, is_tablet, is_touch_capable, is_pc, is_bot")

AGENT_ATTRIBUTES_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT "partition", "offset", user_agent, {_ATTRS} FROM classified
"""

AGENT_ROWS_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT "partition", "offset", md5(user_agent) AS user_agent_id, user_agent AS user_agent_raw, {_ATTRS}
FROM classified WHERE user_agent IS NOT NULL AND user_agent <> ''
"""

AGENT_DIMENSION_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT md5(user_agent) AS user_agent_id, user_agent AS user_agent_raw, {_ATTRS}, count(*) AS events
FROM classified WHERE user_agent IS NOT NULL AND user_agent <> ''
GROUP BY ALL
"""

BOT_SHARE_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT CAST({duck.event_time()} AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE is_bot) AS bot_events,
       (count(*) FILTER (WHERE is_bot))::DOUBLE / count(*) AS share
FROM classified GROUP BY ALL
"""

DEVICE_TRAFFIC_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT CASE WHEN is_bot THEN 'bot' WHEN is_tablet THEN 'tablet' WHEN is_mobile THEN 'mobile'
            WHEN is_pc THEN 'pc' ELSE 'other' END AS device_class,
       browser_family, os_family, count(*) AS events, count(DISTINCT device_id) AS devices
FROM classified GROUP BY ALL
"""
