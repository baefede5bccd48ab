"""The whole pipeline on stored documents, and on tables without rows."""

import os

import corpus_pipeline
from flagforge.session import stage_table
from flagforge.sources.tables import load_table


def test_stages_keep_columns_and_pack_what_is_left(spark, small_dir):
    docs = load_table(spark, small_dir, "documents")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    *filters, (_, last) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = stage_table(stage(spark, docs, small_dir), "tested-stage")
        assert docs.columns == columns, name
        left = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert len(left) == len(set(left)) and set(left) <= ids, name
        ids = set(left)
    pieces = last(spark, docs, small_dir).toPandas()
    assert set(pieces["doc_id"]) == ids
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].tolist() == [0, *ends.tolist()[:-1]] and ends.max() <= corpus_pipeline.SEQUENCE_TOKENS


def test_run_of_all_stages_gives_whole_documents(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).toPandas()
    by_document = pieces.sort_values("piece").groupby("doc_id")
    assert len(pieces) and all(
        d["start"].tolist() == [0, *d["length"].cumsum().tolist()[:-1]] for _, d in by_document)


def test_empty_tables_give_an_empty_result(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        load_table(spark, small_dir, name).limit(0).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
