"""Address-range lookup (IP geolocation) as a bucketed equi-join.

A pure range predicate would plan as a nested-loop join. Instead the range table is made
disjoint ("clipped"), each clipped range is copied into the 2^16-address buckets it spans, and
addresses join on their bucket plus the range check. Because clipped ranges are disjoint, the
bucketed table has at most (ranges + 65,536) rows and every address matches at most one row.

Ordering work (next start, running maximum of ends) is split the same way: inside a bucket by a
window partitioned on the bucket, across buckets over one row per bucket, of which there are at
most 65,536 for IPv4. No step ever sorts the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopflow.functions.ip import ipv4_to_number

BUCKET_BITS = 16
MAX_IPV4 = 4294967295
# Prepared range tables up to this many rows are broadcast to the address side; larger ones are
# joined by a shuffle on the bucket, where adaptive execution splits hot buckets.
DEFAULT_BROADCAST_ROWS = 1_000_000
ATTRIBUTES = ["country_code", "country_name", "region_name", "city_name", "latitude", "longitude"]


def _bucket(col: Column) -> Column:
    return F.shiftright(col, BUCKET_BITS)


def _ordered_bucket(col: Column) -> Column:
    """Bucket of a start, with starts outside the IPv4 space in one bucket below and one above,
    so bucket order follows start order and there are at most 65,538 buckets."""
    return (F.when(col < 0, F.lit(-1)).when(col > MAX_IPV4, F.lit(1 << (32 - BUCKET_BITS)))
            .otherwise(_bucket(col)))


def neighbour_starts(starts: DataFrame, value: str | None = None) -> DataFrame:
    """For a table with one row per distinct ``ip_from``, add ``next_from`` (the next larger
    start) and, when ``value`` is given, ``prev_max`` (the largest ``value`` among smaller starts).
    """
    b = starts.withColumn("_b", _ordered_bucket(F.col("ip_from")))
    per_bucket_aggs = [F.min("ip_from").alias("_bmin")]
    if value:
        per_bucket_aggs.append(F.max(value).alias("_bmax"))
    # One row per non-empty bucket: at most 65,538, bounded by the address space, not by the
    # table size, so broadcasting it is safe.
    buckets = b.groupBy("_b").agg(*per_bucket_aggs)
    # Every bucket row holds at least one start, so the next larger start outside a bucket is the
    # next bucket's minimum (a lead, not an unbounded-following frame, which Spark evaluates in
    # quadratic time). The running maximum over preceding buckets is computed incrementally.
    across = Window.orderBy("_b")
    cols = [F.col("_b"), F.lead("_bmin").over(across).alias("_next_bucket_min")]
    if value:
        cols.append(F.max("_bmax").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_bucket_max"))
    bucket_links = buckets.select(*cols)
    inside = Window.partitionBy("_b").orderBy("ip_from")
    local = b.withColumn("_local_next", F.lead("ip_from").over(inside))
    if value:
        local = local.withColumn("_local_prev_max", F.max(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    joined = local.join(F.broadcast(bucket_links), "_b", "left")
    out = joined.withColumn("next_from", F.coalesce("_local_next", "_next_bucket_min"))
    if value:
        out = out.withColumn("prev_max", F.greatest("_local_prev_max", "_prev_bucket_max"))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def _one_row_per_start(ranges: DataFrame) -> DataFrame:
    """Among rows with equal ``ip_from`` keep the largest ``ip_to``, then the least by the
    remaining columns in table order."""
    rest = ["country_code", "country_name", "region_name", "city_name", "latitude", "longitude"]
    key = F.struct((-F.col("ip_to")).alias("k0"), *[F.col(c) for c in rest])
    best = ranges.groupBy("ip_from").agg(F.min(F.struct(key.alias("k"), *[F.col(c) for c in ["ip_to"] + rest])).alias("r"))
    return best.select("ip_from", *[F.col("r")[c].alias(c) for c in ["ip_to"] + rest])


def clip_ranges(ranges: DataFrame, strict: bool = False, drop_reversed: bool = True) -> DataFrame:
    """Make the range table disjoint, keeping the later start on overlap.

    Rows with ``ip_from > ip_to`` are dropped first (unless ``drop_reversed`` is false, in which
    case they stay as empty candidates that still cut the range before them). Among equal starts
    one row is kept. Each kept row's ``ip_to`` is lowered to one below the next kept start, or to
    the next start itself in ``strict`` mode, where a range covers ``(ip_from, ip_to]``.
    """
    rows = ranges.where(F.col("ip_from") <= F.col("ip_to")) if drop_reversed else ranges
    linked = neighbour_starts(_one_row_per_start(rows))
    limit = F.col("next_from") if strict else F.col("next_from") - 1
    clipped = F.when(F.col("next_from").isNotNull() & (F.col("ip_to") >= limit), limit).otherwise(F.col("ip_to"))
    return linked.select("ip_from", clipped.alias("ip_to"), *ATTRIBUTES)


def prepare_ranges(ranges: DataFrame, strict: bool = False) -> DataFrame:
    """Clipped ranges copied into every bucket they span, ready for ``locate``.

    A candidate is the row with the greatest start at or below the address (strictly below in
    ``strict`` mode); reversed rows stay candidates and so can hide an earlier range.
    """
    clipped = clip_ranges(ranges, strict=strict, drop_reversed=False)
    lo = F.col("ip_from") + 1 if strict else F.col("ip_from")
    lo = F.greatest(lo, F.lit(0))
    hi = F.least(F.col("ip_to"), F.lit(MAX_IPV4))
    return (clipped.select(lo.alias("lo"), hi.alias("hi"), *ATTRIBUTES)
            .where(F.col("lo") <= F.col("hi"))
            .withColumn("bucket", F.explode(F.sequence(_bucket(F.col("lo")), _bucket(F.col("hi"))))))


def prepared_row_bound(ranges: DataFrame) -> int:
    """Upper bound on the rows of ``prepare_ranges(ranges)``: clipped ranges are disjoint, so
    copying them into buckets adds at most one row per bucket of the IPv4 space."""
    return ranges.count() + (1 << (32 - BUCKET_BITS))


def locate(df: DataFrame, number_col: str, prepared: DataFrame,
           broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS, row_bound: int | None = None) -> DataFrame:
    """Left-join each row of ``df`` to the range containing its address number.

    Adds country, region, city, latitude and longitude (all null for a null number or a miss);
    the row count of ``df`` never changes. The prepared table is broadcast only when its size is
    known to be at most ``broadcast_rows``: from ``row_bound`` when given (see
    ``prepared_row_bound``), else by counting it. ``broadcast_rows=None`` never broadcasts: both
    sides are shuffled on the bucket, and adaptive execution splits a hot bucket.
    """
    side = prepared.select(F.col("bucket").alias("_bucket"), F.col("lo").alias("_lo"),
                           F.col("hi").alias("_hi"),
                           F.col("country_name").alias("country"), F.col("region_name").alias("region"),
                           F.col("city_name").alias("city"), "latitude", "longitude")
    if broadcast_rows is not None:
        size = row_bound if row_bound is not None else side.count()
        if size <= broadcast_rows:
            side = F.broadcast(side)
    else:
        # Keep adaptive execution from turning the join back into a broadcast.
        side = side.hint("shuffle_hash")
    left = df.withColumn("_key", _bucket(F.col(number_col)))
    cond = ((left["_key"] == side["_bucket"]) & (F.col(number_col) >= side["_lo"])
            & (F.col(number_col) <= side["_hi"]))
    joined = left.join(side, cond, "left")
    return joined.drop("_key", "_bucket", "_lo", "_hi")


def geolocate(addresses: DataFrame, ranges: DataFrame, ip_col: str = "ip", strict: bool = False,
              broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Locate the text addresses in ``ip_col``: one output row per input row, duplicates kept."""
    numbered = addresses.withColumn("_number", ipv4_to_number(F.col(ip_col)))
    located = locate(numbered, "_number", prepare_ranges(ranges, strict=strict), broadcast_rows,
                     row_bound=prepared_row_bound(ranges))
    return located.drop("_number")


def flag_problems(ranges: DataFrame) -> DataFrame:
    """Add ``problem`` to rows that break the disjoint, ordered layout.

    ``problem`` is the first of: 'reversed' (ip_from > ip_to), 'outside' (a bound outside
    0..2^32-1), 'same_start' (another row has the same start), 'overlap' (the interval shares an
    address with another row's non-empty interval); null for a sound row.
    """
    nonempty = ranges.where(F.col("ip_from") <= F.col("ip_to"))
    per_start_all = ranges.groupBy("ip_from").agg(F.count(F.lit(1)).alias("rows_here"))
    per_start = nonempty.groupBy("ip_from").agg(F.max("ip_to").alias("max_to"))
    linked = neighbour_starts(per_start, value="max_to").select("ip_from", "next_from", "prev_max")
    flagged = (ranges.join(per_start_all, "ip_from", "left").join(linked, "ip_from", "left"))
    overlap = ((F.col("prev_max") >= F.col("ip_from"))
               | (F.col("next_from").isNotNull() & (F.col("next_from") <= F.col("ip_to"))))
    problem = (F.when(F.col("ip_from") > F.col("ip_to"), "reversed")
               .when((F.least("ip_from", "ip_to") < 0) | (F.greatest("ip_from", "ip_to") > MAX_IPV4), "outside")
               .when(F.col("rows_here") > 1, "same_start")
               .when(overlap, "overlap"))
    return flagged.select(*ranges.columns, problem.alias("problem"))


def range_problems(ranges: DataFrame) -> DataFrame:
    """Bounds, country and city of every row with its problem (see `flag_problems`)."""
    return flag_problems(ranges).select("ip_from", "ip_to", "country_code", "city_name", "problem")


def range_file_report(lines: DataFrame) -> DataFrame:
    """Every line of a range file (see ``sources.files.read_ranges_csv``) with its problem, if any.

    Readable lines are compared with each other only; 'unreadable' ones give nulls and their text.
    """
    sound = flag_problems(lines.where(F.col("line").isNull()))
    unreadable = lines.where(F.col("line").isNotNull()).withColumn("problem", F.lit("unreadable"))
    columns = ["ip_from", "ip_to", *ATTRIBUTES, "problem", "line"]
    return sound.select(columns).union(unreadable.select(columns))


PLACE = ["country_name", "region_name", "city_name"]


def _place_changes(ranges: DataFrame, side: str) -> DataFrame:
    """The addresses at which the place changes along a release, with the place that holds from there on.

    Ranges are cut at bucket borders and every bucket starts anew, so that buckets can be read by
    themselves. Where one range ends and the next begins, both give a row and the beginning is greater.
    """
    def point(at: Column, begins: bool, *place: Column) -> Column:
        texts = place or [F.lit(None).cast("string")] * len(PLACE)
        return F.struct(at.alias("at"), F.struct(F.lit(begins).alias("begins"), F.struct(*[t.alias(n) for t, n in zip(texts, PLACE)]).alias("place")).alias(side))

    size = 1 << BUCKET_BITS
    rows = (clip_ranges(ranges).select(F.greatest("ip_from", F.lit(0)).alias("lo"), F.least("ip_to", F.lit(MAX_IPV4)).alias("hi"), *PLACE)
            .where(F.col("lo") <= F.col("hi"))
            .withColumn("bucket", F.explode(F.sequence(_bucket(F.col("lo")), _bucket(F.col("hi"))))))
    first = F.col("bucket") * size
    return rows.select("bucket", F.inline(F.array(
        point(first, False), point(F.greatest("lo", first), True, *[F.col(c) for c in PLACE]),
        point(F.least("hi", first + size - 1) + 1, False)))).where(_bucket(F.col("at")) == F.col("bucket"))


def release_changes(current: DataFrame, new: DataFrame) -> DataFrame:
    """The addresses whose place differs between two releases of the range table, as longest possible runs.

    A place is the exact country, region and city of the range that holds an address once the release is
    made disjoint (see `clip_ranges`), or three nulls outside all ranges. Codes and coordinates don't
    count. Returns (ip_from, ip_to, old_country, old_region, old_city, new_country, new_region, new_city).

    Both releases are compared bucket by bucket. Only runs that reach the border of their bucket, at most
    two for each of the 65,536 buckets, are then joined with their neighbours.
    """
    size = 1 << BUCKET_BITS
    points = (_place_changes(current, "old").unionByName(_place_changes(new, "new"), allowMissingColumns=True)
              .groupBy("bucket", "at").agg(F.max("old").alias("old"), F.max("new").alias("new")))
    by_address = Window.partitionBy("bucket").orderBy("at")
    so_far = by_address.rowsBetween(Window.unboundedPreceding, 0)
    nowhere = F.struct(*[F.lit(None).cast("string").alias(n) for n in PLACE])
    # A release without ranges in a bucket has no rows there.
    places = F.struct(*[F.coalesce(F.last(side, ignorenulls=True).over(so_far)["place"], nowhere).alias(side) for side in ("old", "new")])
    runs = (points.select("bucket", "at", places.alias("places"))
            .withColumn("before", F.lag("places").over(by_address)).where(~F.col("places").eqNullSafe(F.col("before")))
            .withColumn("to", F.coalesce(F.lead("at").over(by_address), (F.col("bucket") + 1) * size) - 1)
            .where(~F.col("places.old").eqNullSafe(F.col("places.new"))))
    at_border = (F.col("at") % size == 0) | ((F.col("to") + 1) % size == 0)
    group = F.when(at_border, F.lit(-1)).otherwise(F.col("bucket"))
    neighbours = Window.partitionBy("group").orderBy("at")
    continues = (F.lag("to").over(neighbours) + 1 == F.col("at")) & F.lag("places").over(neighbours).eqNullSafe(F.col("places"))
    joined = (runs.withColumn("group", group).withColumn("opens", F.when(continues, 0).otherwise(1))
              .withColumn("run", F.sum("opens").over(neighbours.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("group", "run").agg(F.min("at").alias("ip_from"), F.max("to").alias("ip_to"), F.first("places").alias("places")))
    return joined.select("ip_from", "ip_to", *[F.col(f"places.{side}.{n}").alias(f"{side}_{n.removesuffix('_name')}")
                                               for side in ("old", "new") for n in PLACE])
