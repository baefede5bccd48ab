import os

import pytest
from pyspark.sql import functions as F

from flagforge.plans import extract_file_jobs as XJ
from flagforge.sources import extract_lines as X
from flagforge.sources.published import publish
from tests.conftest import data_root
from tests.oracle import run_folder


def _multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_merge_extract_chunks_writes_what_it_returns(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.01")
    got = XJ.merge_extract_chunks(spark, d, str(tmp_path / "m"))
    lines = spark.read.parquet(os.path.join(d, "extract_lines.parquet"))
    assert _multiset(got) == _multiset(X.merged_text(lines))
    text = spark.read.text(os.path.join(run_folder(str(tmp_path / "m")), "merged"))
    assert text.filter(F.col("value").startswith("file_name;")).count() == 1
    dropped = spark.read.option("header", True).option("sep", ";").csv(
        os.path.join(run_folder(str(tmp_path / "m")), "dropped_count")).first()
    assert int(dropped[0]) == X.bad_lines(lines).filter(F.col("action") == "dropped").count()


def test_read_lines_from_files(spark, tmp_path):
    # made-up extract chunk files for the test
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "chunk_a.csv").write_text('a;b\n1;"x;y"\n2;NA\n')
    (folder / "chunk_b.csv").write_text('b;a\nq;3\nr;4;extra\n')
    lines = X.read_lines(spark, str(folder))
    got = sorted(tuple(r) for r in X.merged_text(lines, ["a", "b"]).select("a", "b").collect())
    assert got == [("1", "x;y"), ("2", None), ("3", "q")]


def test_large_files_are_split_with_right_line_numbers(spark, tmp_path):
    for name, n in (("a", 30_000), ("b", 7), ("c", 12_345)):
        (tmp_path / f"{name}.csv").write_text("".join(f"{name};{i}\n" for i in range(1, n + 1)))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 3
        lines = X.read_lines(spark, str(tmp_path))
        assert lines.count() == 30_000 + 7 + 12_345
        assert lines.filter(F.split("line", ";")[1].cast("int") != F.col("line_number")).isEmpty()
    finally:
        spark.conf.set(setting, before)


def test_a_published_table_shows_the_newest_run(spark, tmp_path):
    schema = spark.range(1).schema
    for run, n in enumerate((3, 5)):
        path = str(tmp_path / f"run-{run}")
        spark.range(n).write.parquet(path)
        assert publish(spark, "newest_numbers", path, "parquet", schema).count() == n
    assert spark.table("newest_numbers").count() == 5 and os.path.isdir(tmp_path / "run-0")
    spark.range(2).write.saveAsTable("own_numbers", path=str(tmp_path / "own"))
    with pytest.raises(ValueError):
        publish(spark, "own_numbers", path, "parquet", schema)
    assert spark.table("own_numbers").count() == 2
    for table in ("newest_numbers", "own_numbers"):  # the files lie outside the catalog and stay
        spark.sql(f"DROP TABLE {table}")
