"""Change log of the data-quality rules that configuration documents define."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagforge.session import stage_table
from flagforge.sources.json_docs import parse_array

RULES = "config_id long, uploaded_at timestamp_ntz, entity string, table_name string, rule_id string, rule string"
TABLE = ["entity", "table_name"]


def _digest(rule: dict) -> str:
    """Equal for rules that are equal as JSON values: key order, spacing and escapes don't matter."""
    text = json.dumps(rule, sort_keys=True, separators=(",", ":"))
    return hashlib.sha256(text.encode()).hexdigest()


def rules_of(body: str | None) -> Iterator[tuple[str, str, str | None, str | None]]:
    """``(entity, table, rule id, digest)`` of every rule in a document, and one row with nulls for every object
    that names an entity and a table, so that a table without rules is known too."""
    for record in parse_array(body, whole_numbers=True) or []:
        if isinstance(record, dict) and isinstance(record.get("entity"), str) and isinstance(record.get("table"), str):
            yield record["entity"], record["table"], None, None
            rules = record.get("rules")
            for rule in rules if isinstance(rules, list) else []:
                if isinstance(rule, dict) and isinstance(rule.get("rule_id"), str):
                    yield record["entity"], record["table"], rule["rule_id"], _digest(rule)


def rule_changes(docs: DataFrame) -> DataFrame:
    """``config_id, entity, table_name, rule_id, change, previous_config_id``: rules that a document adds, removes or
    changes against the document before it that names the same entity and table. Documents that aren't JSON arrays
    are skipped. A document's objects for one table are taken together, and so are rules that share an id."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(i, at, *rule) for i, at, body in zip(pdf["config_id"], pdf["uploaded_at"], pdf["body"]) for rule in rules_of(body)]
            yield pd.DataFrame(rows, columns=["config_id", "uploaded_at", *TABLE, "rule_id", "rule"])

    rules = stage_table(docs.select("config_id", "uploaded_at", "body").mapInPandas(run, RULES), "rules")
    by_upload = Window.partitionBy(*TABLE).orderBy("uploaded_at", "config_id")
    versions = rules.select("config_id", "uploaded_at", *TABLE).distinct().select(
        "config_id", *TABLE, F.lag("config_id").over(by_upload).alias("previous_config_id"),
        F.lead("config_id").over(by_upload).alias("next_config_id"))
    defined = (rules.filter(F.col("rule_id").isNotNull()).groupBy("config_id", *TABLE, "rule_id")
               .agg(F.sort_array(F.collect_set("rule")).alias("rules")))
    # A document's rules are new in its own comparison and old in that of the document after it.
    old = defined.join(versions, ["config_id", *TABLE]).filter(F.col("next_config_id").isNotNull()).select(
        F.col("next_config_id").alias("config_id"), *TABLE, "rule_id", F.col("rules").alias("old"))
    both = defined.withColumnRenamed("rules", "new").join(old, ["config_id", *TABLE, "rule_id"], "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("new") != F.col("old"), "changed")
    return (both.withColumn("change", change).filter(F.col("change").isNotNull()).join(versions, ["config_id", *TABLE])
            .select("config_id", *TABLE, "rule_id", "change", "previous_config_id"))
