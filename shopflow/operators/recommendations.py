"""Recommendations: what to recommend on a product's page, and what the recommendations sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shopflow.functions.text import digits_to_bigint
from shopflow.operators import behaviour as BH
from shopflow.operators import sales as S

SALES_FIELDS = [*S.LINE_FIELDS, "collection", "recommendation_product_id", "recommendation_clicked_position"]
# Products of one visitor that are paired in one piece; a visitor with more has several blocks of them.
PRODUCTS_PER_BLOCK = 1000


def product_pairs(visits: DataFrame, per_block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """How many devices two products share, for all pairs that share any.

    ``visits`` has distinct rows (device_id, product_id, audience), where ``audience`` is a value of the
    product that is carried along. Returns (a, b, shared) with ``a.product_id < b.product_id``, both of
    them structs of product_id and audience.

    The products of a device are dealt to blocks of bounded size and the blocks are paired, so that a
    device with very many products is paired by many tasks and never held as a whole. Pairs are counted
    with a map-side combined aggregation.
    """
    sizes = visits.groupBy("device_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(per_block)).alias("blocks"))
    blocks = (visits.join(sizes, "device_id")
              .groupBy("device_id", F.pmod(F.xxhash64("product_id"), F.col("blocks")).alias("block"))
              .agg(F.collect_list(F.struct("product_id", "audience")).alias("products")))
    left = blocks.select("device_id", F.col("products").alias("of_a"))
    right = blocks.select("device_id", F.col("products").alias("of_b"))
    return (left.join(right, "device_id").select("of_b", F.explode("of_a").alias("a"))
            .select("a", F.explode(F.filter("of_b", lambda b: b["product_id"] > F.col("a.product_id"))).alias("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))


def similar_products(mentions: DataFrame, ignored_devices: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products most similar to each product by the devices that mention both.

    Similarity is the cosine of the two audiences: shared devices divided by the root of the product of
    their sizes. Equally similar products are ranked by id. Mentions without a device or a readable
    product id do not count, nor do those of ``ignored_devices`` (device_id).

    Who mentioned what is needed for the audiences, the blocks and both sides of the pairs. It is therefore
    checkpointed, far smaller than the events that would be parsed each time.
    """
    visits = (mentions.where(F.col("device_id").isNotNull() & F.col("product_id").isNotNull())
              .select("device_id", "product_id").distinct().join(ignored_devices, "device_id", "left_anti").checkpoint())
    audiences = visits.groupBy("product_id").agg(F.count(F.lit(1)).alias("audience"))
    pairs = product_pairs(visits.join(audiences, "product_id"))
    both = pairs.select("shared", F.inline(F.array(F.struct(F.col("a").alias("this"), F.col("b").alias("other")),
                                                   F.struct(F.col("b").alias("this"), F.col("a").alias("other")))))
    # For one product, similarity grows with shared * shared / audience of the other. These decimals keep
    # different fractions apart for audiences of up to a billion devices, which rounded roots would not.
    shared = F.col("shared").cast("decimal(9,0)")
    closeness = (shared * shared).cast("decimal(19,0)") / F.col("other.audience").cast("decimal(18,0)")
    ranking = Window.partitionBy("product_id").orderBy(F.desc("closeness"), "recommended_id")
    ranked = (both.select(F.col("this.product_id").alias("product_id"), F.col("other.product_id").alias("recommended_id"), "shared",
                          (F.col("shared") / F.sqrt(F.col("this.audience").cast("double") * F.col("other.audience"))).alias("similarity"),
                          closeness.alias("closeness"))
              .withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= n))
    return ranked.select("product_id", F.col("rank").cast("int").alias("rank"), "recommended_id", "shared", "similarity")


def clicked_before(lines: DataFrame, clicks: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Add to every line the latest click of its device on its product at or before its time.

    ``lines`` have device_id, product_id, event_time, order_id and pos; ``clicks`` have device_id,
    product_id (neither null) and ``click``, a struct that starts with the click's time ``t`` and orders
    the clicks. The column ``click`` is null where there was none.

    Clicks and lines are ordered inside buckets of time, and the last click of each bucket is handed on to
    the later ones, so no task sorts all clicks of a device. A line without device or product is a key of
    its own and so never piles up with others.
    """
    known = F.col("device_id").isNotNull() & F.col("product_id").isNotNull()
    on = F.struct(F.when(known, F.col("device_id")).alias("device_id"), F.when(known, F.col("product_id").cast("bigint")).alias("product_id"),
                  F.when(~known, F.struct("order_id", "pos")).alias("line"))
    line = F.struct(*lines.columns)
    asked = lines.select(on.alias("on"), F.col("event_time").alias("t"), line.alias("line"))
    given = clicks.select(F.struct("device_id", "product_id", F.lit(None).cast(asked.schema["on"].dataType["line"].dataType).alias("line")).alias("on"),
                          F.col("click.t").alias("t"), "click")
    rows = (asked.unionByName(given, allowMissingColumns=True)
            .withColumn("bucket", BH.time_bucket(F.unix_micros("t"), bucket_seconds)))
    inside = Window.partitionBy("on", "bucket").orderBy("t", F.col("line").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy("on").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("on", "bucket").agg(F.max("click").alias("last"))
               .select("on", "bucket", F.max("last").over(across).alias("earlier")))
    latest = rows.withColumn("click", F.max("click").over(inside)).where(F.col("line").isNotNull())
    return latest.join(earlier, ["on", "bucket"]).select("line.*", F.coalesce("click", "earlier").alias("click"))


def recommendation_sales(clean: DataFrame) -> DataFrame:
    """Order lines, units and revenue per currency and slot of the recommendation that led to the product.

    A line is recommended when its device had clicked a recommendation of the product before, however
    long ago; the latest such click gives the slot.
    """
    t = BH.event_time_col()
    clicks = (clean.where(F.col("collection") == "reco_clicked")
              .select("device_id", digits_to_bigint(F.col("recommendation_product_id")).alias("product_id"),
                      F.struct(t.alias("t"), "partition", "offset", F.col("recommendation_clicked_position").alias("position")).alias("click"))
              .where(F.col("device_id").isNotNull() & F.col("product_id").isNotNull()))
    lines = S.order_lines(clean, keep=["device_id"]).select("order_id", "pos", "device_id", "product_id", "event_time", "currency", "amount", "revenue")
    return (clicked_before(lines, clicks)
            .groupBy("currency", F.col("click").isNotNull().alias("recommended"), F.col("click.position").alias("position"))
            .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("units"),
                 S.money_sum("revenue").alias("revenue")))
