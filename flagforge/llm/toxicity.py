"""Toxicity scores from two class-conditional Kneser-Ney language models.

Both models predict the next letter of a word from the letters before it: one is estimated on
documents labelled toxic, the other on ordinary ones. Where a class has rarely or never seen a
context, it backs off to counts that both classes share, so spelling variants of known
expressions still score and unknown words stay neutral. Differences between the models count as
far as they exceed their sampling error. A document's score adds up its words' evidence of
toxicity, weak or strong, normalised by its number of words; ordinary words do not offset it, so
that the language or topic of a text does not hide what it says.

Counts and ratios of letter sequences are tables. Tasks look up a small table of ratios in memory;
a large one is joined to the distinct words of the documents, so that no process has to hold it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagforge.functions.joins import broadcast_if_small
from flagforge.functions.ordered import running_totals
from flagforge.session import stage_table

CONTEXT = 4  # letters before the predicted one
SHARED_CONTEXT = 2
DISCOUNT = 0.75
HELD_GRAMS = 500_000  # a larger table of ratios is joined instead of held in memory
LETTERS = re.compile(r"[^\W\d_]+")
NEUTRAL = 0.25  # a word's log-likelihood ratio up to this size is no evidence
ERRORS = 1.5  # standard errors by which a letter sequence's log-likelihood ratio is reduced
MAX_COUNTED_WORDS = 300_000  # distinct words that a task holds before it turns them into letter sequences
MAX_WORD = 40  # letters of one scored part; longer words are scored part by part


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def grams(word: str):
    """Every letter of a word (and its end) with up to ``CONTEXT`` characters before it."""
    for part in LETTERS.findall(word):
        for at in range(0, len(part), MAX_WORD):
            s = f"^{part[at:at + MAX_WORD]}$"
            for i in range(1, len(s)):
                yield s[max(0, i - CONTEXT):i + 1]


@dataclass
class Model:
    """Log-likelihood ratios, toxic over ordinary, of the letter sequences whose ratio exceeds its
    sampling error: in ``known``, or in ``table`` (``gram, ratio``) where they are many."""

    known: dict[str, float]
    table: DataFrame | None = None
    slope: float = 1.0
    threshold: float = 1e-6

    def word(self, word: str) -> float:
        known = self.known
        return max(sum([known.get(g, 0.0) for g in grams(word)]) - NEUTRAL, 0.0)

    def ratio(self, words: list[str], cache: dict[str, float]) -> float:
        """Mean evidence of toxicity per word; 0 without words."""
        total = 0.0
        for w in words:
            r = cache.get(w)
            if r is None:
                r = cache[w] = self.word(w)
            total += r
        return total / max(1, len(words))

    def score(self, ratio):
        return 1 / (1 + np.exp(np.clip(-self.slope * (np.asarray(ratio) - self.threshold), -500, 500)))


def compare_models(counts: DataFrame) -> DataFrame:
    """``gram, r, error`` of the letter sequences in ``counts`` (see ``count_grams``): the log-likelihood ratio
    of its last letter, toxic over ordinary, and the ratio's standard error."""
    letters = max(2, counts.select(F.right("gram", F.lit(1))).distinct().count())
    g = (counts.withColumn("context", F.expr("left(gram, length(gram) - 1)"))
         .withColumn("lower", F.right("gram", F.lit(SHARED_CONTEXT + 1))))
    # Shared backoff: in how many sequences a letter follows a short context, whichever class holds them.
    lower = stage_table(g.groupBy("lower").agg(F.count("*").alias("n"), F.expr("left(lower, length(lower) - 1)").alias("h")),
                        "shared-counts")
    of_h = lower.groupBy("h").agg(F.sum("n").alias("of_h"))
    shared = lower.join(broadcast_if_small(of_h), "h").select(
        "lower", ((F.col("n") + 1 / letters) / (F.col("of_h") + 1)).alias("shared"))
    contexts = g.groupBy("context").agg(*[a for name in ("toxic", "ordinary") for a in (
        F.sum(name).alias(f"all_{name}"), F.count_if(F.col(name) > 0).alias(f"seen_{name}"))])
    g = g.join(broadcast_if_small(shared), "lower").join(contexts, "context")

    def log_likelihood(name):
        n, all_n = F.col(name), F.greatest(F.col(f"all_{name}"), F.lit(1))
        back = F.when(F.col(f"all_{name}") > 0, DISCOUNT * F.col(f"seen_{name}") / all_n).otherwise(1.0)
        return F.log(F.greatest(n - DISCOUNT, F.lit(0.0)) / all_n + back * F.col("shared"))

    share = (F.col("toxic") + F.col("ordinary")) / (F.col("all_toxic") + F.col("all_ordinary"))
    error = F.sqrt(sum(1 / F.greatest(F.col(f"all_{name}") * share, F.lit(0.1)) for name in ("toxic", "ordinary")))
    return g.select("gram", (log_likelihood("toxic") - log_likelihood("ordinary")).alias("r"), error.alias("error"))


def gram_ratios(counts: DataFrame) -> DataFrame:
    """``gram, ratio`` of the letter sequences whose log-likelihood ratio exceeds its sampling error."""
    return (compare_models(counts).filter(F.abs("r") > ERRORS * F.col("error"))
            .select("gram", (F.col("r") - F.signum("r") * ERRORS * F.col("error")).alias("ratio")))


def count_grams(labelled: DataFrame) -> DataFrame:
    """``gram, ordinary, toxic``: occurrences of letter sequences in all rows of ``text, toxic``.
    A word counts once a document, since its repetitions there say little about other documents.
    Tasks count words first and letter sequences of distinct words then, before the shuffle."""
    def count(frames):
        words, totals = {0: Counter(), 1: Counter()}, {0: Counter(), 1: Counter()}

        def settle():
            for k, total in totals.items():
                for word, n in words[k].items():
                    for g in grams(word):
                        total[g] += n
                words[k].clear()

        for f in frames:
            for text, toxic in zip(f["text"], f["toxic"], strict=True):
                words[int(toxic)].update(set(words_of(text)))
                if len(words[int(toxic)]) > MAX_COUNTED_WORDS:
                    settle()
        settle()
        found = list(totals[0].keys() | totals[1].keys())
        for at in range(0, len(found), 50_000):
            part = found[at:at + 50_000]
            yield pd.DataFrame({"gram": part, "ordinary": [totals[0][g] for g in part],
                                "toxic": [totals[1][g] for g in part]})

    return (labelled.mapInPandas(count, "gram string, ordinary long, toxic long").groupBy("gram")
            .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Model | None:
    """Fit both models and the decision threshold on every labelled document.

    Labels that are neither 0 nor 1 are ignored; a document labelled more than once is toxic if
    one label says so. Returns None when either class has no document with words."""
    known = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id"))
             .agg(F.max(label_col).cast("int").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    labelled = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
                .join(broadcast_if_small(known), "_id"))
    counts = stage_table(count_grams(labelled.select("text", "toxic")), "letter-counts")
    if counts.filter("toxic > 0").isEmpty() or counts.filter("ordinary > 0").isEmpty():
        return None
    table = stage_table(gram_ratios(counts), "letter-ratios")
    if table.count() > HELD_GRAMS:
        model = Model({}, table)
    else:
        model = Model({r["gram"]: r["ratio"] for r in table.collect()})
    return calibrate(model, ratios(labelled.select("text", "toxic"), model))


def calibrate(model: Model, rated: DataFrame) -> Model:
    """Put the threshold where fewest of the documents in ``rated`` (``ratio, toxic``) are misjudged, half way
    between two ratios. Documents are counted per ratio, so that only a few numbers reach the driver."""
    counts = rated.groupBy("ratio").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary"))
    counts = stage_table(running_totals(counts, [], ["ratio"], ["toxic", "ordinary"]), "rated-documents")
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.min("ratio").alias("least")).first()
    if not total["toxic"]:
        return model
    # Misjudged if this ratio is the first to count as toxic; the cut above all ratios misjudges every toxic document.
    errors = F.col("cum_toxic") - F.col("toxic") + total["ordinary"] - F.col("cum_ordinary") + F.col("ordinary")
    best = counts.agg(F.min(F.struct(errors.alias("errors"), "ratio")).alias("best")).first()["best"]
    if best["errors"] <= total["toxic"] and best["ratio"] > total["least"]:
        below = counts.filter(F.col("ratio") < best["ratio"]).agg(F.max("ratio")).first()[0]
        model.threshold = max(1e-6, (below + best["ratio"]) / 2)  # a text without evidence is not toxic
    middle = [F.min(F.when(F.col("cum_toxic") >= k, F.col("ratio"))) for k in ((total["toxic"] + 1) // 2, total["toxic"] // 2 + 1)]
    model.slope = 4 / max(1e-6, sum(counts.agg(*[m.alias(f"m{i}") for i, m in enumerate(middle)]).first()) / 2 - model.threshold)
    return model


def word_evidence(words: DataFrame, table: DataFrame) -> DataFrame:
    """``word, evidence`` of the distinct ``words`` that speak for toxicity, by a join with ``gram, ratio``."""
    def split(frames):
        for f in frames:
            for at in range(0, len(f), 1_000):
                pairs = [(w, g) for w in f["word"].iloc[at:at + 1_000] for g in grams(w)]
                yield pd.DataFrame(pairs, columns=["word", "gram"])

    return (words.mapInPandas(split, "word string, gram string").join(table, "gram").groupBy("word")
            .agg((F.sum("ratio") - NEUTRAL).alias("evidence")).filter("evidence > 0"))


def joined_ratios(docs: DataFrame, model: Model, text_col: str) -> DataFrame:
    """``docs`` with ``_ratio`` and ``_score`` from a model whose letter sequences are a table.

    Texts are told apart by their digest. Copies of a text add to both sides of the mean alike."""
    def count(frames):
        for f in frames:
            for key, text in zip(f["_key"], f["_text"], strict=True):
                if n := Counter(words_of(text)):
                    yield pd.DataFrame({"_key": key, "word": list(n.keys()), "n": list(n.values())})

    key = F.sha2(F.col(text_col).cast("string"), 256)
    words = stage_table(docs.select(key.alias("_key"), F.col(text_col).cast("string").alias("_text"))
                        .filter("_text IS NOT NULL").mapInPandas(count, "_key string, word string, n long"), "words")
    evidence = word_evidence(words.select("word").distinct(), model.table)
    rated = (words.join(evidence, "word", "left").groupBy("_key")
             .agg((F.sum(F.col("n") * F.coalesce("evidence", F.lit(0.0))) / F.sum("n")).alias("_ratio")))
    logit = model.slope * (F.col("_ratio") - model.threshold)
    return (docs.withColumn("_key", key).join(rated, "_key", "left").drop("_key")
            .withColumn("_ratio", F.coalesce("_ratio", F.lit(0.0)))
            .withColumn("_score", 1 / (1 + F.exp(F.greatest(F.least(-logit, F.lit(500.0)), F.lit(-500.0))))))


def ratios(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``ratio`` and ``score``, the probability-like toxicity in [0, 1]."""
    if model.table is not None:
        return (joined_ratios(docs, model, text_col).drop(text_col)
                .withColumnsRenamed({"_ratio": "ratio", "_score": "score"}))
    held = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name != text_col]
    schema = type(docs.schema)(kept).add("ratio", "double").add("score", "double")

    def rate(frames):
        m, cache = held.value, {}
        for f in frames:
            if len(cache) > 3 * MAX_COUNTED_WORDS:
                cache.clear()
            r = np.array([m.ratio(words_of(t), cache) for t in f[text_col]], float)
            yield f.drop(columns=text_col).assign(ratio=r, score=m.score(r))

    return docs.mapInPandas(rate, schema)


def score_documents(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every document; 0.5 or more means toxic. Null and empty texts get the
    score of a text without evidence; without a model every score is 0. Other columns are ignored."""
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    if model is None:
        return slim.select("doc_id", F.lit(0.0).alias("score"))
    return ratios(slim, model).select("doc_id", "score")


def drop_toxic(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """The documents that score below 0.5, with all their columns. Null and empty texts stay, and
    without a model everything does."""
    if model is None:
        return docs
    if model.table is not None:
        return joined_ratios(docs, model, text_col).filter("_score < 0.5").select(docs.columns)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        m, cache = held.value, {}
        for batch in batches:
            if len(cache) > 3 * MAX_COUNTED_WORDS:
                cache.clear()
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            yield batch.filter(pa.array(m.score([m.ratio(words_of(t), cache) for t in texts]) < 0.5, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
