"""Jobs that apply the corpus operators to whole tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.llm import language, toxicity
from flagforge.llm.decontaminate import contained_items
from flagforge.llm.hard_negatives import hard_negatives
from flagforge.llm.html_text import extract_text
from flagforge.llm.importance import resample
from flagforge.llm.jaccard_groups import similar_documents
from flagforge.llm.mixing import mix
from flagforge.llm.packing import pack
from flagforge.llm.pseudonyms import pseudonymise_texts
from flagforge.llm.token_files import read_token_files, write_token_files
from flagforge.llm.tokens import token_pieces, vocabulary_path
from flagforge.llm.top_k import integer_vectors, top_k
from flagforge.llm.warc import read_records, write_archives
from flagforge.sources.tables import load_table

SEQUENCE_TOKENS = 2048


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; only longer documents are cut."""
    docs = load_table(spark, tables_dir, "documents")
    pieces = token_pieces(docs, vocabulary_path(), end_id=0, max_tokens=SEQUENCE_TOKENS)
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to seekable files and describe each document as read back."""
    files = write_token_files(load_table(spark, tables_dir, "documents"), vocabulary_path(), end_id=1)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads as revisits, and list the records as read back."""
    index = write_archives(load_table(spark, tables_dir, "pages"))
    return read_records(index, with_payload=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = integer_vectors(load_table(spark, tables_dir, "embeddings"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_text(load_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def _held_out():
    """Documents kept apart from training: a fifth, chosen by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = load_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, load_table(spark, tables_dir, "labels").filter(~_held_out()))
    return toxicity.score_documents(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item's shingles that they hold."""
    return contained_items(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format, and their number.
    The setting ``spark.flagforge.pseudonym.secret`` holds the key; without it each run has a random one."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise_texts(docs, pseudonym_key(spark), count_col="n_replaced")


def pseudonym_key(spark: SparkSession) -> bytes | None:
    key = spark.conf.get("spark.flagforge.pseudonym.secret", None)  # Spark hides settings of such names in its logs
    return key.encode() if key else None


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs.filter(~_held_out()), language.vocabulary_path())
    return language.identify(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles have a similarity of 0.9 or more."""
    return similar_documents(load_table(spark, tables_dir, "documents"), threshold=0.9, words=3)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources of all documents in the proportions 1, 2 and 3, repeating, up to three times each."""
    return mix(load_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def draw_benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a twentieth of the documents of at least 20 words, by their likeness to the benchmark texts."""
    return resample(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"),
                    percent=5, min_words=20)


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Every seventh vector is filed under the next of the ten
    labels, so that some negatives are as close as positives."""
    rows = load_table(spark, tables_dir, "embeddings").filter("vec_id IS NOT NULL AND label IS NOT NULL")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = integer_vectors(rows, keep={"label": moved})
    return hard_negatives(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
