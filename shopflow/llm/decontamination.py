"""Find short test items inside long documents by MinHash containment search.

An item is contained when at least ``percent`` / 100 of its distinct five-word shingles occur in
the document, whatever else the document holds.  Items are divided by the size of their shingle
sets into partitions that double in size.  The sketch of an item is the set of its least hash
values; in a partition whose largest item has ``u`` shingles it holds ``u - ceil(percent u / 100) +
1`` of them, so that a document containing the item holds at least one sketch value: the search
misses nothing.  Each (document, item) pair found is verified by exact shingle containment: Spark counts
the shingles that both have, one row per shingle, so that a document holding thousands of items costs no
more than as many documents holding one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bitmap import build_bitmap, may_hold, pack, unpack
from shopflow.llm.shingles import SHINGLE_WORDS, shingle_sets
from shopflow.llm.stored import stored

PERCENT = 80


def item_sketches(items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per item (id, text) with words: item, all its shingles and its MinHash sketch."""
    def sketch(batches):
        for batch in batches:
            rows, shingles, sketches = [], [], []
            for i, members in enumerate(shingle_sets(batch.column(1))):
                if len(members):
                    largest = (1 << len(members).bit_length()) - 1
                    rows.append(i)
                    shingles.append(members.view(np.int64))
                    sketches.append(members[:largest + percent * largest // -100 + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(shingles, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))], ["item", "shingles", "sketch"])

    kind = items.schema["item"].dataType.simpleString()
    return (items.select("item", "text")
            .mapInArrow(sketch, f"item {kind}, shingles array<long>, sketch array<long>").distinct())


def _short_lengths(items: DataFrame) -> list[int]:
    """The numbers of words, below that of a shingle, that items have."""
    n_words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0))
    return [r.n for r in items.select(n_words.alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct().collect()]


def _item_shingles_in(docs: DataFrame, known, shorter: list[int]) -> DataFrame:
    """Per document that may share shingles with an item: its columns but the text, those shingles
    and the size of its whole set.  All other shingles end here and are never shuffled."""
    others = [f for f in docs.schema.fields if f.name != "text"]

    def search(batches):
        bits = unpack(known.value)
        for batch in batches:
            rows, found = [], []
            for i, members in enumerate(shingle_sets(batch.column(batch.schema.get_field_index("text")), shorter)):
                common = members[may_hold(bits, members)]
                if len(common):
                    rows.append(i)
                    found.append(common.view(np.int64))
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(f.name)).take(at) for f in others]
                + [pa.array(found, pa.list_(pa.int64()))], [f.name for f in others] + ["found"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others)
    return docs.mapInArrow(search, f"{schema}, found array<long>")


def _without_case(text: Column) -> Column:
    """``text`` in small letters and then in capitals, which makes all forms of a letter equal, also ß and ς."""
    return F.upper(F.lower(text))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """One row per document and item it contains.

    Returns (id, item id, item_shingles, shared, containment, text_key), where text_key is the
    SHA-256 of the document's text.  Capitals and small letters of any script count as equal.  An
    item of one to four words has one shingle, its whole sequence, and is found wherever these words
    follow each other.  Null and empty texts, on either
    side, contain nothing and are contained in nothing.  Repeated rows give one result row; rows
    that share an id but not the text give one each.  Other columns are not looked at; an empty
    table on either side gives an empty result.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id_col).alias("item"), _without_case(F.col(item_text_col)).alias("text"))
    sketches = item_sketches(items, percent)
    known = spark.sparkContext.broadcast(pack(build_bitmap(
        sketches.select(F.explode("shingles").alias("shingle")), F.col("shingle"))))
    texts = docs.select(F.col(id_col).alias("id"), _without_case(F.col(text_col)).alias("text"),
                        F.sha2(F.col(text_col), 256).alias("text_key"))
    found = stored(_item_shingles_in(texts, known, _short_lengths(items)), "item-shingles")
    hits = found.select("id", "text_key", F.explode("found").alias("value"))
    pairs = hits.join(sketches.select("item", F.explode("sketch").alias("value")), "value").select("id", "text_key", "item").distinct()
    wanted = (pairs.join(sketches.select(F.col("item").alias("its_item"), "shingles"), F.col("item").eqNullSafe(F.col("its_item")))
              .select("id", "text_key", "item", F.xxhash64("shingles").alias("version"), F.size("shingles").alias("item_shingles"),
                      F.explode("shingles").alias("value")))
    both = (wanted.alias("w").join(hits.distinct().alias("h"), (F.col("w.value") == F.col("h.value")) & (F.col("w.text_key") == F.col("h.text_key"))
                                   & F.col("w.id").eqNullSafe(F.col("h.id"))))
    shared = both.groupBy("w.id", "w.text_key", "item", "version", "item_shingles").agg(F.count(F.lit(1)).alias("shared"))
    return (shared.where(F.col("shared") * 100 >= F.col("item_shingles") * percent)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "item_shingles", "shared",
                    (F.col("shared") / F.col("item_shingles")).alias("containment"), "text_key").distinct())
