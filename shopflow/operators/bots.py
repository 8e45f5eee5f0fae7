"""Crawler detection from device behaviour.

Devices whose agent declares a crawler are the positive examples; a logistic regression over
per-device behaviour features then scores every device, and devices that score high although
their agent looks like a browser are flagged. Features are computed with one map-side combined
aggregation per device, so even a device sending a large share of all traffic is cheap. Distinct values
are counted exactly: a sketch would take kilobytes for each of the many devices with a few events.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from shopflow.operators import agents as A
from shopflow.operators.behaviour import event_time_col

FEATURES = ["log_events", "events_per_active_half_hour", "view_share", "listing_share", "cart_share",
            "no_referrer_share", "night_share", "distinct_product_share", "distinct_ip_count"]

# Event fields that the features are computed from.
EVENT_FIELDS = ["device_id", "user_agent", "time_stamp", "ip", "product_id", "collection", "cart_products", "referrer_url"]


def device_features(events: DataFrame, rules: list[A.Rule]) -> DataFrame:
    """Behaviour features and the declared-bot label, one row per device."""
    c = A.classify(events.where(F.col("device_id").isNotNull() & (F.col("device_id") != "")), rules)
    t = event_time_col()
    rows = c.select(
        "device_id", "is_bot", "ip", "product_id",
        F.floor(F.unix_seconds(t) / 1800).alias("half_hour"),
        (F.col("collection") == "view_item").cast("int").alias("is_view"),
        (F.col("collection") == "view_listing").cast("int").alias("is_listing"),
        F.col("cart_products").isNotNull().cast("int").alias("has_cart"),
        (F.col("referrer_url").isNull() | (F.col("referrer_url") == "")).cast("int").alias("no_ref"),
        (F.hour(t) < 6).cast("int").alias("is_night"))
    agg = rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("half_hour").alias("active_half_hours"),
        F.avg("is_view").alias("view_share"), F.avg("is_listing").alias("listing_share"),
        F.avg("has_cart").alias("cart_share"), F.avg("no_ref").alias("no_referrer_share"),
        F.avg("is_night").alias("night_share"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("ip").cast("double").alias("distinct_ip_count"),
        F.max(F.col("is_bot").cast("int")).alias("declared_bot"))
    return agg.select(
        "device_id", "events", "declared_bot",
        F.log1p("events").alias("log_events"),
        (F.col("events") / F.greatest(F.col("active_half_hours"), F.lit(1))).alias("events_per_active_half_hour"),
        "view_share", "listing_share", "cart_share", "no_referrer_share", "night_share",
        (F.col("products") / F.col("events")).alias("distinct_product_share"), "distinct_ip_count")


def _labelled(features: DataFrame) -> DataFrame:
    return features.withColumn("label", F.col("declared_bot").cast("double")).na.fill(0.0, FEATURES)


def train(features: DataFrame, max_iter: int = 50):
    """Fit scaler and logistic regression on devices labelled by their declared agent.

    Crawlers are rare among devices, so both classes get the same total weight.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter, regParam=0.01)
    n, bots = features.agg(F.count(F.lit(1)), F.coalesce(F.sum("declared_bot"), F.lit(0))).first()
    weight = F.when(F.col("declared_bot") == 1, n / (2 * max(bots, 1))).otherwise(n / (2 * max(n - bots, 1)))
    return Pipeline(stages=[assembler, scaler, lr]).fit(_labelled(features).withColumn("weight", weight))


def reliable_threshold(model, features: DataFrame) -> float:
    """The least score, in steps of 0.01, from which at least half of ``features`` declare a crawler.

    Above 1, which no score reaches, if there is none: then the model tells too little to flag anyone.
    """
    scored = score(model, features)
    steps = scored.groupBy(F.floor(F.col("bot_score") * 100).alias("step")).agg(
        F.count_if("declared_bot").alias("bots"), F.count(F.lit(1)).alias("devices"))
    counts = [(r.step, r.bots, r.devices) for r in steps.collect()]  # at most 101 rows
    for step in range(1, 101):
        bots, devices = (sum(c[i] for c in counts if c[0] >= step) for i in (1, 2))
        if devices and 2 * bots >= devices:
            return step / 100
    return 1.01


def usual_volume(features: DataFrame, deviations: float = 6.0) -> float:
    """The largest usual ``log_events``: the median and so many robust standard deviations."""
    middle = features.agg(F.percentile_approx("log_events", 0.5)).first()[0] or 0.0
    spread = features.agg(F.percentile_approx(F.abs(F.col("log_events") - middle), 0.5)).first()[0] or 0.0
    return middle + deviations * 1.4826 * spread


def score(model, features: DataFrame, threshold: float = 0.5, volume: float = float("inf")) -> DataFrame:
    """Score devices; flag those without a declared crawler that score or send too much."""
    scored = model.transform(_labelled(features))
    p = vector_to_array("probability")[1]
    suspicious = (p >= threshold) | (F.col("log_events") > volume)
    return scored.select("device_id", "events", (F.col("declared_bot") == 1).alias("declared_bot"),
                         *FEATURES, p.alias("bot_score"), (suspicious & (F.col("declared_bot") == 0)).alias("flagged"))


def score_devices(features: DataFrame) -> DataFrame:
    """Per device: features, whether its agent declares a bot, the model's score and the flag.

    The threshold is chosen on a fifth of the devices, with a model of the others. Crawlers of a kind
    that no agent declares are unknown to the model, so an unusual volume is reason enough as well.
    ``features`` is read several times and should be checkpointed. Without devices the result is empty;
    with too few to hold any out, only an unusual volume flags a device.
    """
    if features.isEmpty():
        return features.select("device_id", "events", (F.col("declared_bot") == 1).alias("declared_bot"), *FEATURES,
                               F.lit(0.0).alias("bot_score"), F.lit(False).alias("flagged"))
    held_out = F.pmod(F.xxhash64("device_id"), F.lit(5)) == 0
    others = features.where(~held_out)
    threshold = 1.01 if others.isEmpty() else reliable_threshold(train(others), features.where(held_out))
    return score(train(features), features, threshold, usual_volume(features))
