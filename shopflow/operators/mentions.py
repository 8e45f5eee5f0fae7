"""Product mentions in events and catalog rows built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopflow.functions.text import digits_to_bigint

ORDERING = ["timestamp", "partition", "offset", "pos"]
# Event fields that mentions are read from.
EVENT_FIELDS = ("cart_products", "product_id", "current_url")


def product_mentions(clean: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per product mentioned by a cleaned event, with the page URL.

    If the cart is non-null its items are the mentions (``pos`` = item index in the cleaned cart),
    skipping items whose id is null or 0, and the top-level id is ignored. Otherwise the top-level
    id, if any, is the one mention at pos 0 (the text '0' is kept). A mention needs a URL.
    ``product_id`` is ``product_id_text`` read as a 64-bit integer when it is plain digits, else null.
    """
    keep = list(["partition", "offset", "timestamp"] if keep is None else keep)
    cart_ids = F.filter(
        F.transform(F.col("cart_products"), lambda it, i: F.when(
            it["product_id"].isNotNull() & (it["product_id"] != 0),
            F.struct(i.alias("pos"), it["product_id"].cast("string").alias("product_id_text")))),
        lambda m: m.isNotNull())
    top_id = F.when(F.col("product_id").isNotNull(), F.array(
        F.struct(F.lit(0).alias("pos"), F.col("product_id").alias("product_id_text"))))
    # The URL condition sits inside the generated array rather than in a filter, so the payload
    # is parsed once (a filter would be pushed below the parse and parse it a second time).
    mentions = F.when(F.col("current_url").isNotNull(),
                      F.when(F.col("cart_products").isNotNull(), cart_ids).otherwise(top_id))
    return (clean.select(*keep, "current_url", F.inline(mentions))
            .select(*keep, F.col("pos").cast("int").alias("pos"), "product_id_text",
                    digits_to_bigint(F.col("product_id_text")).alias("product_id"), "current_url"))


def discover_products(mentions: DataFrame, order_by: list[str] | None = None,
                      group_by: list[str] | None = None) -> DataFrame:
    """Catalog rows from mentions: one per product (per extra ``group_by`` key, e.g. batch_id)
    with the URL of its last mention, not yet looked up.

    Mentions with an unreadable id are skipped. ``max_by`` aggregates partially before the
    shuffle, so a product mentioned by a large share of events costs one row per map task.
    """
    order_by = order_by or ORDERING
    group_by = list(group_by or [])
    last = F.max_by("current_url", F.struct(*order_by))
    return (mentions.where(F.col("product_id").isNotNull())
            .groupBy(*group_by, "product_id").agg(last.alias("current_url"))
            .select(*group_by, "product_id", "current_url", F.lit(False).alias("is_crawl"),
                    F.lit(None).cast("string").alias("product_name")))


def mention_counts(mentions: DataFrame) -> DataFrame:
    """Mentions, readable ids and skipped ids, in one row."""
    return mentions.agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count("product_id").alias("readable"),
        F.count(F.when(F.col("product_id").isNull(), F.lit(1))).alias("skipped"))


def url_history(mentions: DataFrame) -> DataFrame:
    """First and last message time and count of mentions per product and URL."""
    return (mentions.where(F.col("product_id").isNotNull())
            .groupBy("product_id", "current_url")
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("mentions")))
