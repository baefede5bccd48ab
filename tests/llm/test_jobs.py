"""The corpus jobs with their own settings, against plain recomputation from the stored tables."""

import os
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from flagforge.llm import jobs
from flagforge.llm.decontaminate import contained_items
from flagforge.llm.toxicity import DISCOUNT, SHARED_CONTEXT, compare_models
from tests.llm.test_page_and_vector_operators import digest


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] for r in rows}


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def crc(numbers):
    return zlib.crc32(np.array(numbers, "<u4").tobytes())


def held_out(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


def test_packed_pieces_fill_sequences_without_gaps(spark, small_dir, ids):
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in jobs.pack_documents(spark, small_dir).collect():
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, tokens in ids.items():
        whole, parts = [*tokens, 0], [r for _, r in sorted(pieces[i].items())]
        want = [whole[at:at + 2048] for at in range(0, len(whole), 2048)]
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in parts] == [(2048 * n, len(p), crc(p)) for n, p in enumerate(want)]
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [at for at, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= 1 + -(-sum(len(t) + 1 for t in ids.values()) // 2048)


def test_stored_ids_run_on_from_document_to_document(spark, small_dir, ids):
    start, want = 0, []
    for i in sorted(ids):
        want.append((i, start, len(ids[i]) + 1, crc([*ids[i], 1])))
        start += len(ids[i]) + 1
    assert sorted(map(tuple, jobs.store_token_ids(spark, small_dir).collect())) == want


def test_archived_pages(spark, small_dir, tmp_path):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url", "html")
    odd = spark.createDataFrame([(9001, "u", None), (9002, "u", ""), (9003, "u", "x" * 3_000_000)], pages.schema)
    pages.unionByName(odd).write.parquet(str(tmp_path / "pages.parquet"))
    rows, first = pages.unionByName(odd).collect(), {}
    for r in sorted(rows, key=lambda r: r["page_id"]):
        first.setdefault(r["html"] or "", r["page_id"])
    want = {(r["page_id"], len((r["html"] or "").encode()), digest(r["html"]), "revisit" if (to := first[r["html"] or ""]) < r["page_id"] else "response",
             to if to < r["page_id"] else None) for r in rows}
    assert {tuple(r) for r in jobs.archive_pages(spark, str(tmp_path)).collect()} == want


def test_nearest_vectors(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    v = {r["vec_id"]: np.floor(256 * np.array(r["embedding"], float)).astype(int) for r in rows}
    want = []
    for q in (i for i in v if i % 50 == 0):
        best = sorted((-int(v[q] @ x), i) for i, x in v.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, small_dir).collect())) == sorted(want)


def test_similar_documents(spark, small_dir, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: {i} for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    assert {tuple(r) for r in jobs.link_similar_documents(spark, small_dir).collect()} == \
        {(i, len(sets[i]), min(group[i])) for i in texts}


@pytest.mark.parametrize("job,table,column", [(jobs.score_toxicity, "labels", "toxic"), (jobs.identify_languages, "documents", "lang")])
def test_held_out_labels_are_never_learned(spark, small_dir, tmp_path, job, table, column):
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == table:  # other labels on the held-out rows must change nothing
            pandas = rows.toPandas()
            wrong = pandas["doc_id"].map(held_out)
            pandas.loc[wrong, column] = 1 - pandas.loc[wrong, column] if column == "toxic" else "xx"
            spark.createDataFrame(pandas, rows.schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        else:
            rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r["doc_id"]: r for r in job(spark, small_dir).collect()}
    assert {i: r["held_out"] for i, r in got.items()} == {i: held_out(i) for i in got}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {str(r) for r in job(spark, str(tmp_path)).collect()} == {str(r) for r in got.values()}


def test_letter_models_match_plain_counts(spark):
    counts = {"^a": (5, 0), "^b": (1, 4), "^ab": (3, 1), "^ac": (2, 0), "^bc": (0, 4), "^abc": (2, 1), "^abca": (9, 2), "^abcd": (0, 7), "^abcda": (1, 1)}
    table = spark.createDataFrame([(g, o, t) for g, (o, t) in counts.items()], "gram string, ordinary long, toxic long")
    letters = len({g[-1] for g in counts})

    def probability(gram, side):
        same = {g: n[side] for g, n in counts.items() if g[:-1] == gram[:-1]}
        lower = gram[-SHARED_CONTEXT - 1:]
        tails = [g[-SHARED_CONTEXT - 1:] for g in counts]
        shared = (tails.count(lower) + 1 / letters) / (sum(t[:-1] == lower[:-1] for t in tails) + 1)
        total = sum(same.values())
        back = DISCOUNT * sum(n > 0 for n in same.values()) / total if total else 1.0
        return max(same[gram] - DISCOUNT, 0) / max(1, total) + back * shared

    got = {r["gram"]: r["r"] for r in compare_models(table).collect()}
    assert got == {g: pytest.approx(np.log(probability(g, 1) / probability(g, 0))) for g in counts}


def test_contained_items_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(40)]
    item = lambda n: list(rng.choice(words, n))
    items = {i: item(n) for i, n in enumerate([1, 2, 4, 5, 9, 14, 30, 60])}
    docs = {}
    for i in range(60):
        inside = list(items[i % 8])
        for at in rng.integers(0, len(inside), i % 3):
            inside[at] = "other"
        docs[i] = item(int(rng.integers(0, 200))) + inside + item(int(rng.integers(0, 200)))
    docs[99] = ["z"] * 200_000 + items[7]  # a very long text
    runs = lambda w, n: {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}
    want = {}
    for i, text in docs.items():
        for k, q in items.items():
            share = len(runs(text, min(5, len(q))) & runs(q, min(5, len(q)))) / len(runs(q, min(5, len(q))))
            if share >= 0.8:
                want[i, k] = pytest.approx(share)
    frame = lambda rows, names: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], names)
    got = contained_items(frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in got.collect()} == want
