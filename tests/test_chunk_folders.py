"""The data source of extract chunk folders, against Spark's own text source and the line parser."""

import pytest

from flagforge.sources import chunk_folders as C
from flagforge.sources import extract_lines as X


@pytest.fixture
def delivery(spark, tmp_path):
    # made-up extract chunk files for the test
    files = {
        "kr33/chunk_0.csv": 'entity_name;ctt_vin;layer_name\nXX00;"a;b";History\nXX00;NA\n\nXX00;x;y;extra\n"";"say ""hi""";é\n',
        "kr33/chunk_1.csv": '"ctt_vin";reporting_date;ctt_term_months\r\nv1;2024-02-29;12\r\nv2;2023-02-29;1x',
        "nl14/chunk_0.csv": "ctt_vin;anomaly_flag\n" + "".join(f"v{i};{i % 2}\n" for i in range(25_000)),
        "nl14/empty.csv": "",
        "nl14/_SUCCESS": "",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    C.register(spark)
    return str(tmp_path)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_rows_equal_the_line_parser(spark, delivery):
    lines = X.read_lines(spark, delivery + "/*/*.csv")
    got = C.read_chunk_folders(spark, delivery)
    assert got.count() == 4 + 2 + 25_000
    assert _rows(got) == _rows(X.parsed_extract(lines))
    numbered = spark.read.format(C.FORMAT).load(delivery).filter("folder = 'kr33'").select("file_name", "line_number")
    assert sorted(map(tuple, numbered.collect())) == [("kr33/chunk_0.csv", n) for n in (2, 3, 4, 6)] + [
        ("kr33/chunk_1.csv", n) for n in (2, 3)]


def test_files_that_cannot_match_are_not_opened(spark, delivery, tmp_path):
    (tmp_path / "pl09").mkdir()
    (tmp_path / "pl09" / "chunk_0.csv.gz").write_bytes(b"made-up text that is no archive")
    rows = spark.read.format(C.FORMAT).load(delivery)
    with pytest.raises(Exception):
        rows.count()
    assert C.read_chunk_folders(spark, delivery, ["kr33", "nl14"]).count() == 25_006
    assert C.read_chunk_folders(spark, delivery, ["none"]).count() == 0
    assert rows.filter("file_name LIKE 'kr33/%' AND ctt_vin = 'v1'").count() == 1
    assert rows.filter("folder = 'kr33' AND (ctt_vin = 'v1' OR layer_name = 'é')").count() == 2
    assert rows.filter(rows["file_name"].endswith("_1.csv")).count() == 2


def test_a_schema_chooses_columns(spark, delivery):
    rows = spark.read.format(C.FORMAT).schema("ctt_vin string, line_number int").load(delivery + "/kr33")
    assert rows.columns == ["ctt_vin", "line_number"] and ("v1", 2) in [tuple(r) for r in rows.collect()]
    with pytest.raises(Exception, match="text columns"):
        spark.read.format(C.FORMAT).schema("ctt_vin int").load(delivery).count()
