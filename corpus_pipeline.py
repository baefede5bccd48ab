"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.llm import toxicity
from flagforge.llm.decontaminate import without_items
from flagforge.llm.jaccard_groups import one_of_each
from flagforge.llm.jobs import SEQUENCE_TOKENS, pseudonym_key
from flagforge.llm.packing import pack
from flagforge.llm.pseudonyms import pseudonymise_texts
from flagforge.llm.tokens import token_pieces, vocabulary_path
from flagforge.session import stage_result
from flagforge.sources.tables import load_table

NEAR_DUPLICATE_WORDS = 5
NEAR_DUPLICATE_SIMILARITY = 0.8
CACHED_WORDS = 100_000  # worker processes still hold memory of the stages before packing


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the labelled ones, rejects."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, load_table(spark, tables_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of similar ones."""
    return one_of_each(docs, NEAR_DUPLICATE_SIMILARITY, NEAR_DUPLICATE_WORDS)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_items(docs, load_table(spark, tables_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    hidden = pseudonymise_texts(docs, pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences: one row per piece with its ids and place."""
    pieces = token_pieces(docs, vocabulary_path(), end_id=0, max_tokens=SEQUENCE_TOKENS, cached_parts=CACHED_WORDS)
    return pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stage_result(spark, name.replace(" ", "-"), lambda: stage(spark, docs, tables_dir))
    return docs
