"""Token ids, packing and token files against plain encoding, on small invented texts."""

import random
import zlib

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from flagforge.llm.packing import Sequences, pack
from flagforge.llm.token_files import TokenFileReader, read_token_files, write_token_files
from flagforge.llm.tokens import WordEncoder, token_pieces, vocabulary_path

ODD_TEXTS = [None, "", " ", "Don't stop. A.,b ...", "<|endoftext|> <|ENDOFTEXT|>", "é É İ ΑΣ", "x\x1cy\tz\r\n\n", "漢字 12345",
             "word " * 3000, "w" * 500]
SCHEMA = "text string, doc_id long, ids string, length string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choices(["tree", "Salt,", "over", "running."], k=rng.randint(1, 90)))
                         for _ in range(200)]
    rows = [(t, i, "unrelated", "unrelated") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, None, None, None), ("tree", None, None, None)], SCHEMA)


def plain_ids(text):
    return Tokenizer.from_file(vocabulary_path()).encode(text or "", add_special_tokens=False).ids


def test_word_cache_gives_the_ids_of_whole_texts():
    encoder = WordEncoder(vocabulary_path())
    for _ in range(2):
        for text, ids in zip(ODD_TEXTS, encoder.encode(ODD_TEXTS), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text)


def test_full_word_cache_keeps_recurring_words(monkeypatch):
    monkeypatch.setattr("flagforge.llm.tokens.MAX_CACHED_PARTS", 4)
    encoder = WordEncoder(vocabulary_path())
    for text in ("salt tree", "salt over", "running salt", "hill"):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain_ids(text)
    assert set(encoder.parts) == {b"", b"salt", b"hill"}


def test_recurring_words_stay_however_often_a_small_cache_fills():
    encoder = WordEncoder(vocabulary_path(), max_parts=4)
    encoder.encode(["salt"])
    for text in ("salt", "tree over running", "hill stone river", "cloud", "wind grass snow", "rain"):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain_ids(text)
        assert b"salt" in encoder.parts and len(encoder.parts) <= 4 + 3


def test_packed_pieces_are_whole_and_gapless(docs):
    pieces = token_pieces(docs, vocabulary_path(), end_id=0, max_tokens=256)
    rows = pack(pieces, 256).toPandas()
    for row in docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).collect():
        own = rows[rows["doc_id"] == row["doc_id"]].drop_duplicates("piece").sort_values("piece")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*plain_ids(row["text"]), 0]
        assert (own["length"].iloc[:-1] == 256).all()
    for _, sequence in rows.groupby("sequence_id"):
        ends = sequence.sort_values("offset")["length"].cumsum()
        assert ends.iloc[-1] <= 256
        assert sorted(sequence["offset"]) == [0, *ends.iloc[:-1]]
    assert rows["sequence_id"].nunique() <= rows["length"].sum() / 256 * 1.05 + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(spark, rule):
    lengths = [random.Random(2).randint(1, 60) for _ in range(400)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "i int, length long")
    rows = pack(pieces, 100, max_pieces=4, max_attention=4000, rule=rule).toPandas()
    by = rows.assign(cost=rows["length"] ** 2).groupby("sequence_id")
    assert len(rows) == 400
    assert by["length"].sum().max() <= 100 and by.size().max() <= 4 and by["cost"].sum().max() <= 4000


def test_best_fit_takes_the_fullest_sequence_with_room():
    s = Sequences((10, 10, 100), (1, 0, 0), "norm")
    assert [s.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    with pytest.raises(ValueError):
        s.place(11)


def test_token_files_round_trip_and_random_access(spark, docs, tmp_path):
    files = write_token_files(docs, vocabulary_path(), end_id=1, folder=str(tmp_path / "ids"))
    back = read_token_files(files).toPandas().sort_values("start")
    want = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [None if np.isnan(d) else d for d in back["doc_id"].astype(float)] == [d for d, _ in want]
    assert back["start"].tolist() == [0, *back["n_tokens"].cumsum().iloc[:-1]]
    known = {d: t for d, t in want if d is not None}
    for doc, ids in zip(back["doc_id"], back["ids"], strict=True):
        if doc == doc and doc is not None:
            assert np.frombuffer(ids, "<u4").tolist() == [*plain_ids(known[doc]), 1]
    some = read_token_files(files, [5, 150, 99999]).collect()
    assert {(r["doc_id"], zlib.crc32(r["ids"])) for r in some} == {
        (d, zlib.crc32(i)) for d, i in zip(back["doc_id"], back["ids"], strict=True) if d in (5, 150)}


def test_damaged_frame_is_noticed(docs, tmp_path):
    path = write_token_files(docs.filter("doc_id < 50"), vocabulary_path(), 1, str(tmp_path / "ids")).first()["path"]
    reader = TokenFileReader(fs.LocalFileSystem(), path)
    reader.checksums = reader.checksums + np.uint32(1)
    with pytest.raises(ValueError):
        list(reader.read())


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert pack(token_pieces(none, vocabulary_path(), 0, 64), 64).count() == 0
    assert read_token_files(write_token_files(none, vocabulary_path(), 1, str(tmp_path / "ids"))).count() == 0
