"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should hold it.  Of all rates that give each
source its target number of words, those with the least relative entropy to the prior rates are the
prior ones times one exponential factor per source, up to the highest rate allowed.  The factors solve
a convex dual problem: Newton's method moves all sources at once, one aggregation over the corpus per
step.  Rates are then rounded into whole copies, so that the words of a source still add up.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.positions import with_positions
from shopflow.llm.stored import stored

MOST_COPIES = 3
BLOCK_ROWS = 50_000
FEW_SOURCES = 10_000
STEPS = 100
TOLERANCE = 1e-10
# Factors lie between e^-FARTHEST and e^FARTHEST.
FARTHEST = 40.0


def n_words(text: Column) -> Column:
    """Words of a text, as runs of anything but space and the control characters 0x09-0x0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share the size of all sources by weight.  None exceeds ``most`` times its source's size;
    what is left over goes to the other sources by weight, until none is above.
    """
    full = F.col("source_size") * most
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    per_weight, before = (total or 0) / (weights or 1), None
    while per_weight != before:
        before = per_weight
        above = F.col("weight") * per_weight > full
        taken, free = sources.agg(F.sum(F.when(above, full)), F.sum(F.when(~above, F.col("weight")))).first()
        if free:
            per_weight = (total - (taken or 0)) / free
    return sources.withColumn("target", F.least(full.cast("double"), F.col("weight") * F.lit(per_weight)))


def balance(cells: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """The exponent of each source's factor: (source, tilt).

    ``cells`` holds sizes by source and prior rate (source, prior, size), ``targets`` one row per source
    (source, target).  A source that cannot reach its target gives all it may.  Newton steps that leave
    the interval known to hold the solution are replaced by halving it.
    """
    mass = F.col("size") * F.least(F.lit(float(most)), F.col("prior") * F.exp("tilt"))
    can_grow = F.col("prior") * F.exp("tilt") < most
    state = (cells.groupBy("source").agg(F.sum(F.when(F.col("prior") > 0, F.col("size") * most).otherwise(0)).alias("full"))
             .alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
             .select("c.source", F.least("full", "target").alias("target"), F.lit(0.0).alias("tilt"),
                     F.lit(-FARTHEST).alias("low"), F.lit(FARTHEST).alias("high"))).checkpoint()
    for _ in range(STEPS):
        now = (cells.alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
               .groupBy("s.source", "target", "tilt", "low", "high")
               .agg(F.sum(mass).alias("words"), F.sum(F.when(can_grow, mass).otherwise(0.0)).alias("slope")))
        off = F.col("words") - F.col("target")
        newton = F.col("tilt") - F.try_divide(off, "slope")
        low, high = F.when(off < 0, F.col("tilt")).otherwise(F.col("low")), F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        met = F.abs(off) <= TOLERANCE * F.greatest("words", "target")
        state = (now.select("source", "target", "tilt", low.alias("low"), high.alias("high"), newton.alias("newton"), met.alias("met"))
                 .select("source", "target", "low", "high", "met", F.when(F.col("met"), F.col("tilt"))
                         .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                         .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt")).checkpoint())
        if state.where("not met and high - low > 1e-12").isEmpty():
            break
    return state.select("source", "tilt")


def _round(batches):
    """Whole copies of documents that arrive by block, long ones first.

    Each document takes the whole number next to its rate that keeps the words taken from its block
    closest to the words wanted, so that shorter documents even out what longer ones left over.
    """
    block, owed = None, 0.0
    for batch in batches:
        copies = []
        columns = (batch.column(name).to_pylist() for name in ("source", "block", "size", "rate"))
        for source, number, size, rate in zip(*columns, strict=True):
            if (source, number) != block:
                block, owed = (source, number), 0.0
            owed += rate * size
            least = int(rate)
            n = least + (rate > least and owed - least * size >= size / 2)
            owed -= n * size
            copies.append(n)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(copies, pa.int32())], [*batch.schema.names, "copies"])


def mix(docs: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix holds each document.

    ``docs`` has (id, source, size, prior), ``targets`` one row per source (source, source_size, target).
    Adds source_size, target, rate and copies.  No document is taken more than ``most`` times.  Null is a
    source like any other; documents without words, and those of prior 0, are never needed and get the
    rate 0.  Repeated rows are documents of their own.  An empty table gives no rows.  The result depends
    on the rows alone, not on their order or partitions.
    """
    cells = docs.groupBy("source", "prior").agg(F.sum("size").alias("size")).checkpoint()
    tilts = balance(cells, targets, most)
    per_source = (targets.alias("t").join(tilts.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")))
                  .select(F.col("t.source").alias("its_source"), "source_size", "target", "tilt"))
    rate = F.when(F.col("size") > 0, F.least(F.lit(float(most)), F.col("prior") * F.exp("tilt"))).otherwise(0.0)
    # Blocks hold some thousand documents whatever the size of their source.
    blocks = per_source.join(docs.groupBy(F.col("source").alias("s")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")),
                             F.col("its_source").eqNullSafe(F.col("s"))).drop("s")
    # One source may hold most documents: few sources go to the documents, not the other way round.
    few = targets.limit(FEW_SOURCES + 1).count() <= FEW_SOURCES
    rated = (docs.join(F.broadcast(blocks) if few else blocks, F.col("source").eqNullSafe(F.col("its_source")))
             .select("id", "source", "size", "source_size", "target", rate.alias("rate"),
                     F.pmod(F.xxhash64("id", "size"), "blocks").alias("block")))
    order = ["source", "block", F.desc("size"), F.xxhash64("id"), "id", "rate"]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rated.schema.fields)
    return rated.repartition("source", "block").sortWithinPartitions(*order).mapInArrow(_round, f"{kinds}, copies int").drop("block")


def mix_by_weight(docs: DataFrame, weight: Column, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                  most: int = MOST_COPIES) -> DataFrame:
    """Mix the documents of all sources so that the sources share the words by weight (see `share_targets`, `mix`).

    ``weight`` is an expression of ``source_at``, the source's position among all sources by value, null
    last.  Other columns of ``docs`` are not looked at.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"),
                               F.lit(1.0).alias("prior")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).select(F.col("source").alias("name"), "source", "source_size")
    placed = with_positions(totals, [F.asc("source_size")], F.asc_nulls_last("name"))
    sources = placed.withColumnRenamed("group_at", "source_at").select("source", "source_size", weight.cast("double").alias("weight")).checkpoint()
    return mix(sized, share_targets(sources, most), most).withColumnRenamed("id", id_col)
