"""Toxicity, language, leaks, pseudonyms and similar documents, on invented texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagforge.llm import jaccard_groups, language, toxicity
from flagforge.operators.components import connected_components
from flagforge.llm.decontaminate import contained_items, without_items
from flagforge.llm.jaccard_groups import link, one_of_each, similar_documents
from flagforge.llm.pseudonyms import Permutation, luhn_digit, pseudonymise, pseudonymise_texts
from flagforge.llm.shingles import shingle_sets

WORDS = "salt tree river stone over under light house green walk slow north paper glass seven".split()


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_permutations_are_bijections_without_fixed_points():
    p = Permutation(b"k")
    for size in (2, 3, 10, 97, 1000):
        image = [p.apply(v, "t", size) for v in range(size)]
        assert sorted(image) == list(range(size))
        assert all(a != b for a, b in enumerate(image))


def test_pseudonyms_keep_format_and_links(spark):
    # Invented personal data: none of these values belongs to anyone.
    text = ('Ann <ann.lee7@mail.example.com> +1 (212) 555-0143, card 4111 1111 1111 1111, 10.20.30.40, 078-05-1120, born '
            '1984-02-29, DE89 3704 0044 0532 0130 00, order 4111111111111112, version 1.2, 2024-13-45.')
    new, n = pseudonymise(text, Permutation(b"k"))
    assert n == 7
    assert pseudonymise(text, Permutation(b"k"))[0] == new != pseudonymise(text, Permutation(b"other"))[0]
    for gone in ("ann.lee7", "555-0143", "4111 1111 1111 1111", "10.20.30.40", "078-05-1120", "1984-02-29", "3704 0044"):
        assert gone not in new
    assert "order 4111111111111112, version 1.2, 2024-13-45." in new
    card = re.search(r"card ([\d ]{19}),", new)[1].replace(" ", "")
    assert luhn_digit(card[:-1]) == card[-1]
    docs = spark.createDataFrame([(1, text, 5), (2, None, 6), (3, "", 7)], "id int, text string, n int")
    rows = pseudonymise_texts(docs, b"k", count_col="n").collect()
    assert [tuple(r) for r in rows] == [(1, new, 7), (2, None, 0), (3, "", 0)]


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(4)
    items = [(i, " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(30))) for i in range(20)]
    cut = " ".join(items[1][1].split()[:26])  # 22 of 26 shingles: contained; 20 of 26: not
    short = " ".join(items[2][1].split()[:24])
    docs = [(0, sentence(rng, 5000) + " " + items[0][1].upper().replace(" ", ",  ") + " " + sentence(rng, 5000), "a"),
            (1, cut, "a"), (2, short, "a"), (3, sentence(rng, 50), "a"), (4, None, "a"), (5, "", "a"), (None, items[3][1], "a")]
    docs = spark.createDataFrame([*docs, docs[1]], "doc_id long, text string, item_id string")
    table = spark.createDataFrame([*items, (98, "too short"), (99, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): round(r["containment"], 3) for r in contained_items(docs, table).collect()}
    assert found == {(0, 0): 1.0, (1, 1): round(22 / 26, 3)}
    assert sorted(str(r["doc_id"]) for r in without_items(docs, table).collect()) == ["2", "3", "4", "5", "None"]
    assert without_items(docs, table.limit(0)).count() == 8
    assert contained_items(docs.limit(0), table).count() == 0


def test_short_items_are_found_as_whole_word_sequences(spark):
    docs = spark.createDataFrame([(1, "He said: Green  river-stone!"), (2, "green stone river"), (3, "evergreen river stone"),
                                  (4, "a b c d e f"), (5, "zebra")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "green river stone"), (2, "Zebra?"), (3, "b c d e"), (4, "a b c d e f"), (5, "...")],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["containment"]) for r in contained_items(docs, items).collect()}
    assert found == {(1, 1, 1.0), (5, 2, 1.0), (4, 3, 1.0), (4, 4, 1.0)}
    assert {r["doc_id"] for r in without_items(docs, items).collect()} == {2, 3}


def brute_components(texts, threshold, words):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 1000 * len(a & sets[j]) >= 1000 * threshold * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root, [len(s) for s in sets]


@pytest.fixture(scope="module")
def copies():
    """Texts of which many are copies with a few words changed, so that chains of links arise."""
    rng, texts = random.Random(6), [None, "", " \t", "one", "ONE", "one two", "one  two"]
    for size in (12, 60, 200):
        base = [f"b{rng.randrange(5000)}" for _ in range(size)]
        for _ in range(110):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(size)] = f"c{rng.randrange(40)}"
            texts.append(" ".join(copy))
    return texts + [sentence(rng, 40) for _ in range(40)]


@pytest.mark.parametrize(("threshold", "words"), [(0.9, 3), (0.8, 5)])
def test_similar_documents_match_all_pairs(spark, copies, threshold, words):
    want, sizes = brute_components(copies, threshold, words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(copies)] + [(None, "one", "x"), (None, None, "x")],
                                 "doc_id long, text string, cluster string")
    rows = {r["doc_id"]: r for r in similar_documents(docs, threshold, words).collect()}
    assert [rows[i]["component_id"] for i in range(len(copies))] == want
    assert [rows[i]["n_shingles"] for i in range(len(copies))] == sizes
    assert rows[None]["component_id"] is None
    kept = one_of_each(docs, threshold, words)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(want))
    assert similar_documents(docs.limit(0), threshold, words).count() == 0


def test_token_group_matrix_links_what_all_pairs_link(copies):
    import pyarrow as pa

    texts = [t for t in copies if t and t.strip()]
    assert link(shingle_sets(pa.array(texts), 3), 0.9).tolist() == brute_components(texts, 0.9, 3)[0]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(edges.union(spark.createDataFrame([(900, 905), (7, 7)], "a long, b long"))).collect()
    assert {r["node"]: r["component"] for r in rows} == {**{i: 1 for i in range(1, 201)}, 900: 900, 905: 900}


def test_toxicity_on_held_out_documents(spark):
    # Invented insults stand for toxic language; "grobnik" comes in endings that training has not seen.
    rng, rows = random.Random(8), []
    syllables = [c + v for c in "bdfgklmnprst" for v in "aeiou"]
    vocabulary = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice("rnst") for _ in range(1500)]
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randint(20, 200))
        if i % 4 == 0:
            for _ in range(1 + len(words) // 40):
                words.insert(rng.randrange(len(words)), "grobnik" + rng.choice(["", "a", "ow", "er"] if i < 400 else ["im", "ul"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:400]] + [(901, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, model).collect()}
    assert sum((scores[i] >= 0.5) != bool(y) for i, _, y in rows[400:]) <= 4
    assert scores[900] == scores[901] < 0.5
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, model).collect()}
    assert kept == {i for i, s in scores.items() if s < 0.5}
    assert toxicity.train(docs, labels.filter("toxic = 0")) is None
    assert toxicity.score_documents(docs, None).filter("score > 0").count() == 0


def test_weak_evidence_of_toxicity_adds_up_in_every_language(spark):
    # Made-up languages: words that start with a toxic stem are common in toxic texts, but known to ordinary ones.
    rng, rows = random.Random(5), []
    languages = [[a + b for a in c for b in v] for c, v in (("bdfgk", "aeiou"), ("lmnpr", "äöüyi"))]
    for i in range(1200):
        syllables = languages[i % 2]
        toxic = i % 12 < 2
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(60, 200))]
        for at in range(len(words)):
            if rng.random() < (0.08 if toxic else 0.004):
                words[at] = "".join(syllables[:2]) + rng.choice(syllables)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(i, y) for i, _, y in rows[:800]], "doc_id long, toxic int"))
    found = {r["doc_id"] for r in toxicity.score_documents(docs, model).filter("score >= 0.5").collect()}
    for language in (0, 1):
        held_out = [(i in found, y) for i, _, y in rows[800:] if i % 2 == language]
        assert sum(f for f, y in held_out if y) >= 0.85 * sum(y for _, y in held_out)
        assert sum(f for f, y in held_out if not y) <= 0.05 * len(held_out)


def test_toxicity_model_larger_than_memory_scores_alike(spark, monkeypatch):
    # Made-up words; "grobnik" stands for an insult.
    rng = random.Random(6)
    rows = [(i, f"{sentence(rng, 30)} {'grobnik ' * (i % 4 == 0)}{sentence(rng, 9)}", int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, " ", 0), (902, rows[0][1], 7)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")

    def results():
        model = toxicity.train(docs, labels)
        scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, model).collect()}
        return model, scores, sorted(toxicity.drop_toxic(docs, model).collect(), key=lambda r: r["doc_id"])

    held, scores, kept = results()
    monkeypatch.setattr(toxicity, "HELD_GRAMS", 3)
    joined, joined_scores, joined_kept = results()
    assert held.known and not joined.known and joined.table.count() == len(held.known) > 3
    assert joined_scores == pytest.approx(scores) and joined_kept == kept
    assert {i for i, s in scores.items() if s >= 0.5} == {i for i, _, y in rows if y} | {902}


def test_language_on_held_out_documents(spark):
    rng = random.Random(9)
    common = {"en": "the and with from that house water little people through".split(),
              "de": "der und mit von dass haus wasser kleine leute durch".split(),
              "fr": "le et avec dans que maison eau petite gens travers".split()}
    rows = [(i, " ".join(rng.choices(common[lang], k=rng.randint(3, 60))), lang)
            for i in range(300) for lang in [rng.choice(list(common))]]
    odd = [(900, None, "en"), (901, "123 !!", None), (902, "", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.learn(docs.filter("doc_id < 200"), language.vocabulary_path())
    got = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert sum(got[i]["lang_pred"] != lang for i, _, lang in rows[200:]) <= 2
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    assert language.learn(docs.limit(0), language.vocabulary_path()) is None


def test_forward_pass_sums_all_segmentations():

    pieces = {"▁": 0.1, "▁a": 0.2, "a": 0.3, "b": 0.1, "ab": 0.25}
    model = language.PieceModel(["x"], {k: np.array([v]) for k, v in pieces.items()})
    # "▁ab": ▁a+b, ▁+a+b, ▁+ab
    assert np.isclose(np.exp(model.log_likelihoods(["ab"])[0, 0]), 0.2 * 0.1 + 0.1 * 0.3 * 0.1 + 0.1 * 0.25)


def test_addresses_in_any_script_are_replaced_whole():
    # Made-up addresses.
    text = "Ask jörg.müller@web.example, Иван@пример.example or ü@x.example."
    new, n = pseudonymise(text, Permutation(b"key"))
    assert n == 3 and len(new) == len(text)
    changed = "".join(c for c, d in zip(text, new, strict=True) if c != d)
    assert "ö" in changed and "Ив" in changed and new.index("@") == text.index("@") and "@пример.example" in new
    assert all(c.isupper() == d.isupper() and c.isascii() == d.isascii() for c, d in zip(text, new, strict=True))


def test_many_values_in_one_text_take_linear_time():
    text = " ".join(f"10.0.{i % 250}.{i % 199}" for i in range(40_000))
    assert pseudonymise(text, Permutation(b"key"))[1] == 40_000


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(["the cat", "²", "½ Ⅷ 12", "", None, "漢"])], "doc_id long, text string, lang string")
    model = language.PieceModel(["en"], {"▁the": np.array([0.5])})
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()}
    assert got == {0: "en", 1: "und", 2: "und", 3: "und", 4: "und", 5: "en"}
    assert language.identify(docs.limit(0), model).count() == 0


def test_large_clusters_are_split_without_losing_links(spark, copies, monkeypatch):
    monkeypatch.setattr(jaccard_groups, "PART_SHINGLES", 4_000)
    want, _ = brute_components(copies, 0.8, 5)
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert [r["component_id"] for r in similar_documents(docs, 0.8, 5).orderBy("doc_id").collect()] == want


def test_documents_half_alike_form_no_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(jaccard_groups, "PART_SHINGLES", 4_000)
    rng = random.Random(1)
    shared = " ".join(f"s{i}" for i in range(84))
    texts = [(i, shared + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))) for i in range(150)]  # similarity near 0.5
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    sets = jaccard_groups.describe_sets(docs, 5, 0.8).select(F.col("doc_id").alias("head"), "bands", "n_shingles")
    clusters = jaccard_groups.candidate_clusters(sets).join(sets.select(F.col("head").alias("node"), "n_shingles"), "node")
    largest = lambda c: max((r["count"] for r in c.groupBy("cluster").count().collect()), default=0)
    assert largest(clusters) > 100 > 3 * largest(jaccard_groups.split_large_clusters(clusters, docs, 0.8, 5))


def test_every_labelled_document_sets_the_toxicity_threshold(spark, monkeypatch):
    n, rated = 30_000, []
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "grobnik").otherwise("garden").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    calibrate = toxicity.calibrate
    monkeypatch.setattr(toxicity, "calibrate", lambda model, rows, *rest: rated.append(rows) or calibrate(model, rows, *rest))
    toxicity.train(docs, labels)
    assert len(rated[0].toPandas()) == n


def test_toxicity_threshold_misjudges_fewest_documents(spark):
    rows = [(0.0, 0)] * 5 + [(0.1, 1), (0.2, 0), (0.4, 1), (0.6, 1), (0.9, 1)]
    model = toxicity.calibrate(toxicity.Model({}), spark.createDataFrame(rows, "ratio double, toxic int"))
    assert model.threshold == pytest.approx(0.05) and model.slope == pytest.approx(4 / (0.5 - 0.05))
