"""Visitor behaviour: traffic counts, visits, search terms, recommendations, identities.

Several of these group by device. One crawler device can send a large share of all traffic, so
nothing here sorts or collects all events of one device in one task: per-device work first
aggregates into fixed time buckets (map-side combined), and only the bucket summaries, whose
number per device is bounded by the time span, are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopflow.functions.days import utc_day
from shopflow.functions.text import collapse_whitespace, digits_to_int, strip_unicode

SESSION_GAP_SECONDS = 1800
# Event fields that visits are computed from.
VISIT_FIELDS = ["device_id", "order_id", "time_stamp"]


def event_time_col() -> Column:
    """``time_stamp`` as UTC epoch seconds, else the message arrival time."""
    return F.coalesce(F.timestamp_seconds(F.col("time_stamp")), F.col("timestamp"))


def time_bucket(micros: Column, gap_seconds: int = SESSION_GAP_SECONDS) -> Column:
    return F.floor(micros / F.lit(gap_seconds * 1_000_000))


def counts_by_day_and_type(clean: DataFrame) -> DataFrame:
    """Events and distinct devices per UTC day of event time and collection (null is a group)."""
    return (clean.select(utc_day(event_time_col()).alias("day"), "collection", "device_id")
            .groupBy("day", "collection")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices")))


def late_events(events: DataFrame, allowed_lag_seconds: int = 3600) -> DataFrame:
    """Messages that arrived more than ``allowed_lag_seconds`` after their event time."""
    et = F.timestamp_seconds(F.col("time_stamp"))
    lag_us = F.unix_micros(F.col("timestamp")) - F.unix_micros(et)
    return (events.where(F.col("time_stamp").isNotNull())
            .select("partition", "offset", et.alias("event_time"), F.col("timestamp").alias("arrival"),
                    F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"), lag_us.alias("_lag"))
            .where(F.col("_lag") > F.lit(allowed_lag_seconds * 1_000_000)).drop("_lag"))


def visit_buckets(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, entry: Column | None = None) -> DataFrame:
    """The visits of each device, one row per device and time bucket in which it was active.

    A new visit begins after more than ``gap_seconds`` of silence. Returns (device_id, bucket,
    session_index, first_t, last_t, events, orders), times in epoch microseconds. All events of a
    bucket belong to its visit. With ``entry``, an expression of the events, its value in the first
    event of the visit (by event time, partition and offset) is added to every row as ``entry``.

    Events are first summarised per device and time bucket of width ``gap_seconds``: inside a
    bucket no two events are more than the gap apart, so only the first event of a bucket can
    open a visit, and it does exactly when the previous non-empty bucket of that device ended
    more than the gap earlier. The ordered step then runs over bucket summaries (at most one per
    device per ``gap_seconds``), never over raw events, so a device with a huge share of the
    traffic still costs a bounded amount of work per task. The result is exact.
    """
    gap_us = gap_seconds * 1_000_000
    rows = clean.where(F.col("device_id").isNotNull()).select(
        "device_id", F.unix_micros(event_time_col()).alias("t"), F.col("order_id").isNotNull().alias("is_order"),
        *([] if entry is None else ["partition", "offset", entry.alias("entry")]))
    summary = [F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("events"),
               F.count(F.when(F.col("is_order"), 1)).alias("orders")]
    if entry is not None:
        summary.append(F.min_by(F.struct("entry"), F.struct("t", "partition", "offset")).alias("entry"))
    per_bucket = rows.withColumn("bucket", time_bucket(F.col("t"), gap_seconds)).groupBy("device_id", "bucket").agg(*summary)
    by_time = Window.partitionBy("device_id").orderBy("bucket")
    starts = (per_bucket
              .withColumn("prev_last", F.lag("last_t").over(by_time))
              .withColumn("opens", (F.col("prev_last").isNull()
                                    | (F.col("first_t") - F.col("prev_last") > F.lit(gap_us))).cast("int"))
              .withColumn("session_index", F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0))))
    if entry is not None:
        opening = F.last(F.when(F.col("opens") == 1, F.col("entry")), ignorenulls=True)
        starts = starts.withColumn("entry", opening.over(by_time.rowsBetween(Window.unboundedPreceding, 0))["entry"])
    return starts.drop("prev_last", "opens")


def sessions(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each device's visits, separated by more than ``gap_seconds`` of silence (see `visit_buckets`)."""
    return (visit_buckets(clean, gap_seconds).groupBy("device_id", "session_index")
            .agg(F.timestamp_micros(F.min("first_t")).alias("start"),
                 F.timestamp_micros(F.max("last_t")).alias("end"),
                 F.sum("events").alias("events"), F.sum("orders").alias("orders"))
            .select("device_id", F.col("session_index").cast("int").alias("session_index"),
                    "start", "end", "events", "orders"))


def session_metrics(visits: DataFrame) -> DataFrame:
    """Per UTC day of visit start: visits, mean events, bounce and conversion rates, mean length."""
    secs = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(1_000_000.0)
    return (visits.groupBy(utc_day("start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg(F.col("events").cast("double")).alias("avg_events"),
                 F.avg((F.col("events") == 1).cast("double")).alias("bounce_rate"),
                 F.avg((F.col("orders") > 0).cast("double")).alias("conversion_rate"),
                 F.avg(secs).alias("avg_seconds")))


def search_term(col: Column) -> Column:
    """Search text with whitespace runs collapsed, stripped and lower-cased; '' becomes null."""
    term = F.lower(collapse_whitespace(col))
    return F.when(term != "", term)


def top_search_terms(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent search terms with their searches and distinct devices."""
    counted = (clean.select(search_term(F.col("key_search")).alias("term"), "device_id")
               .where(F.col("term").isNotNull())
               .groupBy("term").agg(F.count(F.lit(1)).alias("searches"),
                                    F.count_distinct("device_id").alias("devices")))
    top = counted.orderBy(F.desc("searches"), F.asc("term")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("searches"), F.asc("term")))
    return top.select(rank.cast("int").alias("rank"), "term", "searches", "devices")


def recommendation_ctr(clean: DataFrame) -> DataFrame:
    """Shown and clicked recommendations per slot position, with click-through rate."""
    shown_pos = digits_to_int(F.col("recommendation_product_position"))
    rows = clean.select(
        F.when(F.col("collection") == "reco_shown", shown_pos)
        .when(F.col("collection") == "reco_clicked", F.col("recommendation_clicked_position")).alias("position"),
        (F.col("collection") == "reco_shown").alias("is_shown"),
        (F.col("collection") == "reco_clicked").alias("is_clicked"),
    ).where(F.col("is_shown") | F.col("is_clicked"))
    agg = rows.groupBy("position").agg(F.count(F.when(F.col("is_shown"), 1)).alias("shown"),
                                       F.count(F.when(F.col("is_clicked"), 1)).alias("clicked"))
    return agg.select("position", "shown", "clicked",
                      F.when(F.col("shown") > 0, F.col("clicked") / F.col("shown")).alias("ctr"))


def store_conversion(clean: DataFrame) -> DataFrame:
    """Per store: events, visiting devices, ordering devices and their ratio."""
    agg = clean.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("device_id").alias("visitors"),
        F.count_distinct(F.when(F.col("order_id").isNotNull(), F.col("device_id"))).alias("buyers"))
    return agg.select("store_id", "events", "visitors", "buyers",
                      F.when(F.col("visitors") > 0, F.col("buyers") / F.col("visitors")).alias("conversion"))


def store_funnel_daily(clean: DataFrame) -> DataFrame:
    """Per UTC day of event time and store: distinct devices visiting, viewing a product, adding
    to the cart and ordering, with the share of visitors who ordered.

    Each distinct count is a map-side combined aggregation on (day, store, device), so a device
    sending a large share of the traffic costs one row per task and group.
    """
    per = clean.select(
        utc_day(event_time_col()).alias("day"), "store_id", "device_id",
        (F.col("collection") == "view_item").alias("viewed"),
        (F.col("collection") == "add_cart").alias("carted"),
        F.col("order_id").isNotNull().alias("ordered"))
    agg = per.groupBy("day", "store_id").agg(
        F.count_distinct("device_id").alias("visitors"),
        F.count_distinct(F.when(F.col("viewed"), F.col("device_id"))).alias("viewers"),
        F.count_distinct(F.when(F.col("carted"), F.col("device_id"))).alias("cart_adders"),
        F.count_distinct(F.when(F.col("ordered"), F.col("device_id"))).alias("buyers"))
    # Day and store groups holding only events without a device are dropped after counting.
    return agg.where(F.col("visitors") > 0).withColumn("conversion", F.col("buyers") / F.col("visitors"))


def referrer_host(col: Column) -> Column:
    """Lower-cased host of an http(s) URL; null for anything else."""
    host = F.regexp_extract(col, r"^(?i)https?://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1)
    return F.when(col.rlike(r"^(?i)https?://") & (host != ""), F.lower(host))


def referrer_breakdown(clean: DataFrame) -> DataFrame:
    """Events, devices and orders per referring host (null for no or non-web referrer)."""
    return (clean.select(referrer_host(F.col("referrer_url")).alias("host"), "device_id", "order_id")
            .groupBy("host").agg(F.count(F.lit(1)).alias("events"),
                                 F.count_distinct("device_id").alias("devices"),
                                 F.count("order_id").alias("orders")))


def traffic_by(df: DataFrame, *keys: str) -> DataFrame:
    """Events and distinct non-null devices per key combination (nulls are groups)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"),
                                 F.count_distinct("device_id").alias("devices"))


def linked_groups(items: DataFrame, edges: DataFrame, item: str) -> DataFrame:
    """Label items that are linked, however indirectly, through shared nodes.

    ``items`` has one row per item and ``edges`` distinct rows (item, node). Returns (item, label), where
    the label is the least item of the group.

    Connected components by minimum-label propagation over the bipartite graph of items and nodes: each
    round every node takes the least label of its items, every item the least label of its nodes, and then
    the label of its label (pointer jumping, which halves chains so the number of rounds grows with the
    logarithm of the graph's diameter). Rounds repeat until no label changes. Each round's labels are
    written with ``checkpoint()`` to the session's checkpoint folder, which keeps lineage short and
    survives lost executors.
    """
    edges = edges.checkpoint()
    labels = items.select(item).distinct().withColumn("label", F.col(item)).checkpoint()
    while True:
        node_label = edges.join(labels, item).groupBy("node").agg(F.min("label").alias("nl"))
        proposed = edges.join(node_label, "node").groupBy(item).agg(F.min("nl").alias("pl"))
        stepped = (labels.join(proposed, item, "left")
                   .select(item, F.least("label", F.coalesce("pl", "label")).alias("label"), F.col("label").alias("old")))
        parent = stepped.select(F.col(item).alias("label"), F.col("label").alias("grand"))
        jumped = (stepped.join(parent, "label", "left")
                  .select(item, F.least("label", F.coalesce("grand", "label")).alias("label"), "old"))
        updated = jumped.withColumn("changed", F.col("label") < F.col("old")).drop("old").checkpoint()
        labels = updated.select(item, "label")
        if updated.where("changed").isEmpty():
            return labels


def identity_groups(clean: DataFrame) -> DataFrame:
    """Group devices linked through a shared login id or e-mail address (trimmed, lower-cased).

    Only distinct (device, identifier) edges take part, so a hot device contributes one row per
    identifier. The identity is the least device id of the group (see `linked_groups`).
    """
    devices = clean.where(F.col("device_id").isNotNull())
    email = F.lower(strip_unicode(F.col("email_address")))
    edges = (devices.select("device_id", F.explode(F.array(
        F.when(F.col("user_id_db").isNotNull(), F.concat(F.lit("u:"), F.col("user_id_db"))),
        F.when(email != "", F.concat(F.lit("e:"), email)))).alias("node"))
        .where(F.col("node").isNotNull()).distinct())
    labels = linked_groups(devices, edges, "device_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("devices"))
    return labels.join(sizes, "label").select("device_id", F.col("label").alias("identity"), "devices")
