"""Jobs over the message log: parsing, cleaning, quarantine, re-sends, mentions and discovery."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.operators import behaviour as BH
from shopflow.operators import events as E
from shopflow.operators import mentions as M
from shopflow.operators import profile
from shopflow.plans import duck
from shopflow.session import new_work_dir
from shopflow.sources import tables


def parsed(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Parsed events with the named event fields, by default all."""
    return E.parse_events(tables.messages(spark, root), fields=fields or None)


def cleaned(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Cleaned events with the named event fields, by default all."""
    return E.clean_events(parsed(spark, root, *fields))


def mentions(spark: SparkSession, root: str, *fields: str, keep: list[str] | None = None) -> DataFrame:
    """Product mentions of all events with the message columns to keep and the named event fields."""
    events = cleaned(spark, root, *M.EVENT_FIELDS, *fields)
    return M.product_mentions(events, keep=keep if not fields else [*(keep or []), *fields])


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its 31 event fields; unreadable payloads give a row of nulls."""
    return parsed(spark, root)


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Every message as a cleaned event: empty values removed at every level."""
    return cleaned(spark, root)


def clean_options(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned page option list of every message."""
    return parsed(spark, root, "option").select("partition", "offset", E.clean_page_options(F.col("option")).alias("option"))


def clean_cart(spark: SparkSession, root: str) -> DataFrame:
    """The cart of every message, cleaned from the inside out."""
    return parsed(spark, root, "cart_products").select("partition", "offset", E.clean_cart(F.col("cart_products")).alias("cart_products"))


def corrupt_messages(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of rejected messages (written to a new folder, then read back)."""
    rejected = E.quarantine(tables.messages(spark, root))
    path = os.path.join(new_work_dir(spark, "quarantine"), "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the raw payloads by path and type, and whether the event schema declares it."""
    return profile.field_profile(tables.messages(spark, root))


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per group of byte-identical (key, value) messages: the earliest copy and the
    group size. Groups are keyed by the key and a SHA-256 digest of the value, so payloads are
    not shuffled; ``min_by`` and ``count`` combine map-side, so a huge group costs one row per
    map task."""
    msgs = tables.messages(spark, root)
    keyed = msgs.select("key", F.sha2(F.col("value"), 256).alias("digest"),
                        F.length("value").alias("len"), "timestamp", "partition", "offset")
    return (keyed.groupBy("key", "digest", "len")
            .agg(F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset")).alias("first"),
                 F.count(F.lit(1)).alias("copies"))
            .select("first.partition", "first.offset", "copies"))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Messages that arrived more than one hour after their event time."""
    return BH.late_events(parsed(spark, root, "time_stamp"), 3600)


def event_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct devices per day and event type."""
    return BH.counts_by_day_and_type(cleaned(spark, root, "time_stamp", "collection", "device_id"))


def product_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Every product mention of cleaned events with its page URL."""
    return mentions(spark, root, keep=["partition", "offset"])


def product_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows from mentions: one per product with the URL of its latest mention."""
    return M.discover_products(mentions(spark, root))


def skipped_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions with readable and unreadable product ids."""
    return M.mention_counts(mentions(spark, root))


def product_url_history(spark: SparkSession, root: str) -> DataFrame:
    """First and last mention time and count per product and URL."""
    return M.url_history(mentions(spark, root))


# DuckDB statements of the results above, over the tables registered as views.

FIRST_COPIES_SQL = """
SELECT "partition", "offset", copies FROM (
  SELECT "partition", "offset",
         row_number() OVER (PARTITION BY "key", "value" ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY "key", "value") AS copies
  FROM shop_messages)
WHERE rn = 1
"""

# Only for keys without quotes, brackets or dots, which json_tree writes in its own way.
PAYLOAD_FIELDS_SQL = f"""
WITH {duck.MESSAGES_CTE},
v AS (SELECT DISTINCT "partition", "offset", "timestamp", regexp_replace(replace(t.fullkey[3:], '"', ''), '\\[[0-9]+\\]', '[]', 'g') AS path,
             CASE t."type" WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean'
                           WHEN 'NULL' THEN 'null' ELSE 'number' END AS "type"
      FROM msg, json_tree(j) t WHERE t.fullkey <> '$')
SELECT path, "type", count(*) AS messages, timezone('UTC', min("timestamp")) AS first_seen, timezone('UTC', max("timestamp")) AS last_seen,
       path IN ({", ".join(f"'{p}'" for p in profile.declared_paths())}) AS declared
FROM v GROUP BY ALL
"""

DAILY_EVENT_COUNTS_SQL = f"""
WITH {duck.MESSAGES_CTE},
ev AS (SELECT "timestamp", {duck.integer("time_stamp")} AS ts, {duck.clean_text("collection")} AS collection,
              {duck.clean_text("device_id")} AS device_id FROM msg)
SELECT CAST({duck.event_time()} AS DATE) AS day, collection, count(*) AS events,
       count(DISTINCT device_id) AS devices
FROM ev GROUP BY ALL
"""

_MENTIONS_CTE = f"""{duck.MESSAGES_CTE},
ev AS (SELECT "partition", "offset", "timestamp", {duck.clean_cart()} AS cart,
              {duck.clean_text("product_id")} AS top_id, {duck.clean_text("current_url")} AS current_url FROM msg),
cart_ids AS (SELECT "partition", "offset", "timestamp", current_url, unnest(cart) AS item,
                    CAST(generate_subscripts(cart, 1) - 1 AS INTEGER) AS pos
             FROM ev WHERE cart IS NOT NULL AND current_url IS NOT NULL),
mentions AS (
  SELECT "partition", "offset", "timestamp", pos, CAST(item.product_id AS VARCHAR) AS product_id_text, current_url
  FROM cart_ids WHERE item.product_id IS NOT NULL AND item.product_id <> 0
  UNION ALL
  SELECT "partition", "offset", "timestamp", 0 AS pos, top_id AS product_id_text, current_url
  FROM ev WHERE cart IS NULL AND top_id IS NOT NULL AND current_url IS NOT NULL),
readable AS (
  SELECT *, CASE WHEN regexp_full_match(product_id_text, '[0-9]+') THEN TRY_CAST(product_id_text AS BIGINT) END
         AS product_id FROM mentions)"""

PRODUCT_MENTIONS_SQL = f"""
WITH {_MENTIONS_CTE}
SELECT "partition", "offset", pos, product_id_text, product_id, current_url FROM readable
"""

DISCOVERED_PRODUCTS_SQL = f"""
WITH {_MENTIONS_CTE}
SELECT product_id, arg_max(current_url, ("timestamp", "partition", "offset", pos)) AS current_url,
       false AS is_crawl, CAST(NULL AS VARCHAR) AS product_name
FROM readable WHERE product_id IS NOT NULL GROUP BY product_id
"""

MENTION_COUNTS_SQL = f"""
WITH {_MENTIONS_CTE}
SELECT count(*) AS mentions, count(product_id) AS readable, count(*) FILTER (WHERE product_id IS NULL) AS skipped
FROM readable
"""

URL_HISTORY_SQL = f"""
WITH {_MENTIONS_CTE}
SELECT product_id, current_url, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS mentions
FROM readable WHERE product_id IS NOT NULL GROUP BY ALL
"""

LATE_EVENTS_SQL = f"""
WITH {duck.MESSAGES_CTE},
ev AS (SELECT "partition", "offset", "timestamp", {duck.integer("time_stamp")} AS ts FROM msg)
SELECT "partition", "offset", make_timestamp(ts::BIGINT * 1000000) AS event_time,
       timezone('UTC', "timestamp") AS arrival,
       CAST(floor((epoch_us("timestamp") - ts::BIGINT * 1000000) / 1000000) AS BIGINT) AS lag_seconds
FROM ev WHERE ts IS NOT NULL AND epoch_us("timestamp") - ts::BIGINT * 1000000 > 3600000000
"""


def _bad_int(src: str, field: str) -> str:
    p = f"'$.\"{field}\"'"
    return (f"(json_type({src}, {p}) IS NOT NULL AND json_type({src}, {p}) <> 'NULL' AND NOT COALESCE("
            f"json_type({src}, {p}) IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract({src}, {p})::VARCHAR AS HUGEINT) "
            f"BETWEEN -2147483648 AND 2147483647, false))")


def _bad_bool(src: str, field: str) -> str:
    p = f"'$.\"{field}\"'"
    return f"(json_type({src}, {p}) IS NOT NULL AND json_type({src}, {p}) NOT IN ('NULL', 'BOOLEAN'))"


def _bad_list(src: str, field: str, var: str, element_check=None) -> str:
    """A list field holding something other than a list of objects (or nulls), or with an element
    for which ``element_check(var)`` holds."""
    p = f"$.\"{field}\""
    present = f"json_type({src}, '{p}') IS NOT NULL AND json_type({src}, '{p}') <> 'NULL'"
    elements = f"json_extract({src}, '{p}[*]')"
    bad_element = f"json_type({var}) NOT IN ('OBJECT', 'NULL')"
    if element_check is not None:
        bad_element = f"{bad_element} OR (json_type({var}) = 'OBJECT' AND ({element_check(var)}))"
    return (f"(({present}) AND (json_type({src}, '{p}') <> 'ARRAY' OR "
            f"COALESCE(list_bool_or(list_transform({elements}, lambda {var}: {bad_element})), false)))")


def _bad_cart_option(v: str) -> str:
    return f"{_bad_int(v, 'option_id')} OR {_bad_int(v, 'value_id')}"


def _bad_cart_item(v: str) -> str:
    return (f"{_bad_int(v, 'amount')} OR {_bad_int(v, 'product_id')} OR "
            f"{_bad_list(v, 'option', 'o', _bad_cart_option)}")


_EVENT_BAD = " OR ".join([
    _bad_int("j", "order_id"), _bad_int("j", "recommendation_clicked_position"), _bad_int("j", "time_stamp"),
    _bad_bool("j", "is_paypal"), _bad_bool("j", "recommendation"), _bad_bool("j", "utm_medium"),
    _bad_bool("j", "utm_source"), _bad_list("j", "option", "x"), _bad_list("j", "cart_products", "x", _bad_cart_item)])

QUARANTINE_SQL = f"""
WITH {duck.MESSAGES_CTE}
SELECT "partition", "offset",
       CASE WHEN "value" IS NULL OR octet_length("value") = 0 THEN 'empty'
            WHEN j IS NULL THEN 'invalid' ELSE 'type' END AS reason,
       "value"
FROM msg
WHERE "value" IS NULL OR octet_length("value") = 0 OR j IS NULL OR ({_EVENT_BAD})
"""
