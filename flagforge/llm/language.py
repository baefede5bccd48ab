"""Language identification with segmentation-marginalised unigram models.

Every language has its own probabilities over the pieces of one fixed public vocabulary. The
likelihood of a word sums over all ways to cut it into pieces, computed by a forward pass, so it
does not hang on one segmentation. The language with the highest likelihood of the whole text wins.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagforge.functions.joins import broadcast_if_small
from flagforge.session import stage_table

VOCABULARY_FILE = "piece_bpe_32k.model"
SAMPLE_DOCS = 2_000  # documents per language, at most about, from which piece probabilities are learned
SMOOTHING = 0.5
UNKNOWN = 1e-7  # probability of a letter that no piece covers, the same in all languages
MAX_PIECE = 16
MAX_PART = 30  # letters scored as one word; longer ones are scored part by part
CACHED_WORDS = 400_000
START = "▁"  # marks pieces that begin a word
LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the piece vocabulary; the folder defaults to the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; raised digits, fractions and Roman numeral signs are none."""
    return any(any(map(str.isalpha, m[0])) for m in LETTERS.finditer(text or ""))


class PieceModel:
    """Piece probabilities per language: ``languages`` and, per piece, one probability for each."""

    def __init__(self, languages: list[str], pieces: dict[str, np.ndarray]):
        self.languages = languages
        self.rows = {p: i + 2 for i, p in enumerate(pieces)}
        # Row 0: no such piece. Row 1: a single letter outside the vocabulary.
        self.table = np.vstack([np.zeros(len(languages)), np.full(len(languages), UNKNOWN), *pieces.values()])

    def log_likelihoods(self, words: list[str]) -> np.ndarray:
        """One row per word: the log of the summed probability of all its segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        by_length, get = defaultdict(list), self.rows.get
        for at, word in enumerate(words):
            for part in LETTERS.findall(word):
                for i in range(0, len(part), MAX_PART):
                    s = (START if i == 0 else "") + part[i:i + MAX_PART]
                    by_length[len(s)].append((at, s))
        for n, members in by_length.items():
            parts = [s for _, s in members]
            forward = np.zeros((n + 1, len(parts), len(self.languages)))
            forward[0] = 1.0
            for j in range(1, n + 1):
                for i in range(max(0, j - MAX_PIECE), j):
                    found = np.array([get(s[i:j], 0) for s in parts])
                    if i == j - 1:
                        found[found == 0] = 1
                    hit = np.flatnonzero(found)
                    if len(hit):
                        forward[j, hit] += forward[i, hit] * self.table[found[hit]]
            np.add.at(out, [at for at, _ in members], np.log(forward[n]))
        return out


def learn(docs: DataFrame, vocabulary: str, lang_col: str = "lang", text_col: str = "text",
          id_col: str = "doc_id") -> PieceModel | None:
    """Learn piece probabilities from documents with a language and a text.

    About ``SAMPLE_DOCS`` documents of every language are used, chosen by a hash of their ids.
    Returns None if there is none."""
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    known = known.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = stage_table(known.groupBy("lang").agg(F.count("*").alias("n")), "language-sizes")
    chosen = known.join(broadcast_if_small(sizes), "lang").filter(
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) < F.lit(SAMPLE_DOCS * 1_000_000.0) / F.col("n"))

    def count(frames):
        import sentencepiece

        cutter, totals = sentencepiece.SentencePieceProcessor(model_file=vocabulary), defaultdict(Counter)
        for f in frames:
            for lang, text in zip(f["lang"], f["text"], strict=True):
                for piece in cutter.encode(" ".join(LETTERS.findall(text.lower())), out_type=str):
                    totals[lang][piece] += 1
        for lang, pieces in totals.items():
            yield pd.DataFrame({"lang": lang, "piece": list(pieces.keys()), "n": list(pieces.values())})

    counts = (chosen.select("lang", "text").mapInPandas(count, "lang string, piece string, n long")
              .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    table = counts.pivot(index="piece", columns="lang", values="n").fillna(0).sort_index() + SMOOTHING
    table /= table.sum()
    return PieceModel(list(table.columns), dict(zip(table.index, table.to_numpy(), strict=True)))


def identify(docs: DataFrame, model: PieceModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every document; ``score`` is the language's share of the total
    likelihood. Texts that are null or have no letter, and all texts when there is no model, are
    ``und`` with score 0. Of equally likely languages the first in the alphabet wins. Other columns are ignored."""
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    if model is None:
        return slim.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    held = docs.sparkSession.sparkContext.broadcast(model)
    schema = slim.select("doc_id").schema.add("lang_pred", "string").add("score", "double")

    def predict(frames):
        m, rows, scored = held.value, {}, np.empty((0, len(held.value.languages)))
        for whole in frames:
            for at in range(0, len(whole), 1000):
                f = whole[at:at + 1000]
                words = [Counter((t or "").lower().split()) for t in f["text"]]
                if len(rows) > CACHED_WORDS:
                    rows, scored = {}, scored[:0]
                new = list(set().union(*words).difference(rows))
                rows.update(zip(new, range(len(rows), len(rows) + len(new)), strict=True))
                scored = np.vstack([scored, m.log_likelihoods(new)])
                langs, scores = [], []
                for text, counts in zip(f["text"], words, strict=True):
                    if not has_letter(text):
                        langs.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    total = np.fromiter(counts.values(), float) @ scored[[rows[w] for w in counts]]
                    best = int(np.argmax(total))
                    langs.append(m.languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
                yield pd.DataFrame({"doc_id": f["doc_id"], "lang_pred": langs, "score": scores})

    return slim.mapInPandas(predict, schema)
