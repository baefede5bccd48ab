"""Fields, counts and payloads at sizes and shapes that ordinary tables rarely hold."""

import json

from pyspark.sql import functions as F

from flagforge.functions.payload import payload_contract_number
from flagforge.sources.extract_lines import split_fields, unquote


def test_long_quoted_field_with_doubled_quotes(spark):
    text = 'x;""' * 250_000
    df = spark.createDataFrame([(f'a;"{text}";b',)], "line string")
    fields = df.select(F.transform(split_fields(F.col("line")), unquote).alias("f")).first()["f"]
    assert fields == ["a", text.replace('""', '"'), "b"]


def test_payload_must_be_one_json_value(spark):
    key = '"ctt_cms_contract_number"'
    rows = [(f'{{{key}: "1"}}', "1"), (f' {{{key}: 12}} ', "12"), (f'{{{key}: "1"}} x', None), (f'{{{key}: "1"', None),
            ("{'ctt_cms_contract_number': '1'}", None), (f'{{{key}: "1"}}, {{}}', None), (None, None)]
    df = spark.createDataFrame(rows, "payload string, want string")
    assert df.filter(~payload_contract_number(F.col("payload")).eqNullSafe(F.col("want"))).count() == 0
