"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item is contained in a document if at least ``threshold`` of its word shingles occur there,
however long the document is. For an item of ``q`` shingles at most ``m = q - ceil(threshold * q)``
may be missing, so of any ``m + 1`` of them at least one occurs in every document that contains the
item. The search therefore keeps the ``m + 1`` shingles of smallest hash as the item's sketch - its
size follows the item's size - and looks only for these. Documents that hold one are verified with
the exact share of shingles. An item shorter than a shingle is a single one of its own length, so it is
found where all its words stand in a row. Everything is a DataFrame plan: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagforge.functions.joins import broadcast_if_small
from flagforge.session import stage_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
NON_WORD = r"[^\p{L}\p{N}]+"


def split_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NON_WORD), lambda w: w != "")


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``words`` words, in text order with repeats; empty for shorter texts.
    Words are runs of letters and digits; case, punctuation and white space do not matter."""
    hashed = F.transform(split_words(text), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        shifted = [F.slice(h, i + 1, F.greatest(F.size(h) - (words - 1), F.lit(0))) for i in range(words)]
        return F.transform(F.arrays_zip(*[s.alias(f"w{i}") for i, s in enumerate(shifted)]), lambda z: F.xxhash64(z))

    # The outer transform names the hashed words, so that they are computed once and not per slice.
    return F.flatten(F.transform(F.array(hashed), runs))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT, words: int = SHINGLE_WORDS,
                    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, containment`` for every document that contains a benchmark item.

    Rows with a null id or text and items without words take no part. Rows that repeat
    an id count as one document (or item) with all their texts. Other columns are ignored; an empty
    side gives an empty result.
    """
    item_text = F.col(item_text_col)
    length = F.least(F.size(split_words(item_text)), F.lit(words))
    runs = F.coalesce(*[F.when(length == n, shingle_hashes(item_text, n)) for n in range(1, words + 1)])
    item_shingles = (items.filter(F.col(item_id_col).isNotNull() & item_text.isNotNull())
                     .select(F.col(item_id_col).alias("item_id"), length.alias("length"), F.explode(runs).alias("shingle"))
                     .distinct())
    item_shingles = stage_table(item_shingles, "item-shingles")
    lengths = sorted(r["length"] for r in item_shingles.select("length").distinct().collect()) or [words]
    item_shingles = item_shingles.drop("length")
    doc_shingles = F.concat(*[shingle_hashes(F.col("text"), n) for n in lengths])
    sketches = item_shingles.groupBy("item_id").agg(F.sort_array(F.collect_list("shingle")).alias("s"))
    missing = F.size("s") - F.ceil(F.size("s") * F.lit(threshold) - F.lit(1e-9)).cast("int")
    sketches = sketches.select(F.explode(F.slice("s", F.lit(1), missing + 1)).alias("shingle")).distinct()

    texts = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = texts.select("doc_id", F.explode(doc_shingles).alias("shingle"))
    candidates = stage_table(found.join(broadcast_if_small(sketches), "shingle", "left_semi")
                             .select("doc_id").distinct(), "contaminated-candidates")
    whole = (texts.join(broadcast_if_small(candidates), "doc_id", "left_semi")
             .select("doc_id", F.explode(F.array_distinct(doc_shingles)).alias("shingle")))
    shared = (whole.join(broadcast_if_small(item_shingles), "shingle").groupBy("doc_id", "item_id")
              .agg(F.countDistinct("shingle").alias("shared")))
    sizes = item_shingles.groupBy("item_id").agg(F.count("*").alias("size"))
    share = F.col("shared") / F.col("size")
    return (shared.join(broadcast_if_small(sizes), "item_id").filter(share >= threshold - 1e-9)
            .select("doc_id", "item_id", share.alias("containment")))


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; takes the options of
    ``contained_items``. Rows with a null id stay."""
    leaks = contained_items(docs, items, id_col=id_col, **options).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(broadcast_if_small(stage_table(leaks, "contaminated")), id_col, "left_anti")
