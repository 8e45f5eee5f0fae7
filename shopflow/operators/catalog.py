"""The product catalog as a name-lookup work queue.

Rows are pending while ``is_crawl`` is not true and a URL is known. Lookups read stored page
fetches instead of calling the shop, so a whole queue is resolved by one distributed join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopflow.functions.days import utc_day
from shopflow.functions.html import page_title

DECISIVE_STATUSES = (200, 403, 404)
MAX_ATTEMPTS = 3


def pending(catalog: DataFrame) -> DataFrame:
    """Rows still waiting for a lookup: ``is_crawl`` false or null and a non-null URL ('' passes)."""
    return (catalog.where(~F.coalesce(F.col("is_crawl"), F.lit(False)) & F.col("current_url").isNotNull())
            .select("product_id", "current_url"))


def pending_round(catalog: DataFrame, n: int = 500) -> DataFrame:
    """One work round: the first ``n`` pending rows by id, then URL (code point order).

    Planned as a per-partition top-n followed by a merge of n rows per partition, never a
    global sort.
    """
    return pending(catalog).orderBy("product_id", "current_url").limit(n)


def page_titles(responses: DataFrame) -> DataFrame:
    """Heading text of every successful (status 200) fetch; '' when the page has none."""
    return (responses.where(F.col("status") == 200)
            .select("url", "attempt", page_title(F.col("html")).alias("title")))


def fetch_results(responses: DataFrame, *keep: Column) -> DataFrame:
    """What each fetch attempt 1 to 3 says about its URL: (url, the columns ``keep``, d_attempt, d_status, d_name).

    200, 403 and 404 are decisive; anything else (or no response) would have been retried and gives
    nulls. Titles are extracted here, so page bodies never reach a shuffle or a stored result.
    """
    counted = responses.where(F.col("attempt").between(1, MAX_ATTEMPTS))
    decisive = F.col("status").isin(*DECISIVE_STATUSES)
    is_ok = F.col("status") == 200
    name = F.when(is_ok, page_title(F.col("html"), only_if=is_ok)).otherwise(F.lit(""))
    return counted.select(
        "url", *keep,
        F.when(decisive, F.col("attempt")).alias("d_attempt"),
        F.when(decisive, F.col("status")).alias("d_status"),
        F.when(decisive, name).alias("d_name"))


def outcomes(results: DataFrame, *keys: str) -> DataFrame:
    """Outcome of each URL (and further ``keys``) from fetch results: its first decisive response.

    ``name`` is the heading of a decisive 200 and '' otherwise, also when nothing was decisive.
    """
    # Earliest decisive attempt first, then the greatest name among its rows, then the least status.
    rank = F.when(F.col("d_attempt").isNotNull(), F.struct(-F.col("d_attempt"), F.col("d_name"), -F.col("d_status")))
    return (results.groupBy("url", *keys).agg(
        F.min("d_attempt").alias("decisive_attempt"),
        F.max_by("d_status", rank).alias("status"),
        F.max_by("d_name", rank).alias("d_name"))
        .select("url", *keys, "decisive_attempt", "status", F.coalesce("d_name", F.lit("")).alias("name")))


def page_outcomes(responses: DataFrame) -> DataFrame:
    """Outcome of each URL: its first decisive response among attempts 1 to 3."""
    return outcomes(fetch_results(responses))


def page_history(responses: DataFrame) -> DataFrame:
    """Every version of every page: (url, fetched_on, valid_until, name).

    A page has one version per UTC day on which it was fetched, with the outcome of that day's attempts.
    It holds from that day until the day before ``valid_until``, null for the latest version, so the name
    on a given day is found by a join on the URL and these two dates.
    """
    daily = outcomes(fetch_results(responses, utc_day("fetched_at").alias("fetched_on")), "fetched_on")
    later = F.lead("fetched_on").over(Window.partitionBy("url").orderBy("fetched_on"))
    return daily.select("url", "fetched_on", later.alias("valid_until"), "name")


def name_sources(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Which page version each catalog name came from, and whether the product was renamed since.

    ``history`` is that of `page_history`. One row per product and name, compared exactly:
    ``source_url`` and ``source_date`` tell the first version of the product's pages with this name,
    ``last_date`` the last one, and ``latest_name`` the name in the latest version, whatever it is.
    Of versions of one day the least URL counts.
    """
    pages = catalog.where(F.col("current_url").isNotNull()).select("product_id", F.col("current_url").alias("url")).distinct()
    seen = pages.join(history.where(F.col("name") != ""), "url").select("product_id", "name", F.struct("fetched_on", "url").alias("version"))
    sources = seen.groupBy("product_id", F.col("name").alias("product_name")).agg(
        F.min("version").alias("first"), F.max("version.fetched_on").alias("last_date"))
    latest = seen.groupBy("product_id").agg(
        F.min_by("name", F.struct(-F.unix_date("version.fetched_on"), "version.url")).alias("latest_name"))
    names = catalog.where(F.col("product_name") != "").select("product_id", "product_name").distinct()
    return (names.join(sources, ["product_id", "product_name"], "left").join(latest, "product_id", "left")
            .select("product_id", "product_name", F.col("first.url").alias("source_url"), F.col("first.fetched_on").alias("source_date"),
                    "last_date", "latest_name", F.coalesce(F.col("latest_name") != F.col("product_name"), F.lit(False)).alias("renamed")))


def resolve_names(pending_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Lookup results: each pending row whose URL has recorded fetches, with its outcome's name.

    Pending rows whose URL was never fetched give nothing and stay pending. ``outcomes`` has one
    row per URL, so the join never multiplies rows.
    """
    return (pending_rows.join(outcomes.select(F.col("url").alias("current_url"), "name"),
                              "current_url", "inner")
            .select("product_id", "current_url", F.col("name").alias("product_name"),
                    F.lit(True).alias("is_crawl")))


def merge_with_changes(catalog: DataFrame, results: DataFrame) -> DataFrame:
    """Apply lookup results to the catalog: every row of a product with a result gets its name
    and ``is_crawl`` true; nothing is inserted or deleted and URLs never change.

    Results are first reduced to one name per product, the greatest by code point (so any
    non-empty name beats ''). Merging the same results twice changes nothing. ``changed`` tells
    which rows differ from before; the catalog has no key by which they could be found later.
    """
    best = (results.groupBy("product_id").agg(F.max("product_name").alias("new_name"))
            .withColumn("matched", F.lit(True)))
    merged = catalog.join(best, "product_id", "left")
    hit = F.coalesce(F.col("matched"), F.lit(False))
    differs = ~(F.col("is_crawl").eqNullSafe(True) & F.col("product_name").eqNullSafe(F.col("new_name")))
    return merged.select(
        "product_id", "current_url",
        F.when(hit, F.lit(True)).otherwise(F.col("is_crawl")).alias("is_crawl"),
        F.when(hit, F.col("new_name")).otherwise(F.col("product_name")).alias("product_name"),
        (hit & differs).alias("changed"))


def merge_names(catalog: DataFrame, results: DataFrame) -> DataFrame:
    """The catalog after applying lookup results (see `merge_with_changes`)."""
    return merge_with_changes(catalog, results).drop("changed")


def current_products(catalog: DataFrame) -> DataFrame:
    """One row per product: best non-empty name, whether any row was looked up, URL and row counts."""
    return catalog.groupBy("product_id").agg(
        F.max(F.when(F.col("product_name") != "", F.col("product_name"))).alias("product_name"),
        F.coalesce(F.bool_or("is_crawl"), F.lit(False)).alias("crawled"),
        F.count_distinct("current_url").alias("urls"),
        F.count(F.lit(1)).alias("rows"))


def name_coverage(catalog: DataFrame) -> DataFrame:
    """Distinct products in all, with a non-empty name, looked up without a name, and pending."""
    is_pending = ~F.coalesce(F.col("is_crawl"), F.lit(False)) & F.col("current_url").isNotNull()
    per_product = catalog.groupBy("product_id").agg(
        F.bool_or(F.coalesce(F.col("product_name") != "", F.lit(False))).alias("named"),
        F.bool_or(F.coalesce(F.col("is_crawl"), F.lit(False))).alias("crawled"),
        F.bool_or(is_pending).alias("pending"))
    return per_product.agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("named"), 1)).alias("named"),
        F.count(F.when(F.col("crawled") & ~F.col("named"), 1)).alias("empty"),
        F.count(F.when(F.col("pending"), 1)).alias("pending"))


def unfetched_urls(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """URLs of pending rows that have no recorded fetch at all, with their distinct products."""
    fetched = responses.select(F.col("url").alias("current_url")).distinct()
    return (pending(catalog).join(fetched, "current_url", "left_anti")
            .groupBy("current_url").agg(F.count_distinct("product_id").alias("products")))
