import json
import os
from datetime import datetime

import pytest

from flagforge.operators.rule_changes import rule_changes

SCHEMA = "config_id long, uploaded_at timestamp_ntz, body string"


def compared(docs):
    """The change log by comparing parsed documents one after another; rows are ``(id, time, body)``."""
    last, out = {}, []
    for i, _, body in sorted(docs, key=lambda d: (d[1], d[0])):
        try:
            records = json.loads(body)
        except ValueError:
            continue
        held = {}
        for r in records if isinstance(records, list) else []:
            if isinstance(r, dict) and isinstance(r.get("entity"), str) and isinstance(r.get("table"), str):
                rules = held.setdefault((r["entity"], r["table"]), {})
                for rule in r["rules"] if isinstance(r.get("rules"), list) else []:
                    if isinstance(rule, dict) and isinstance(rule.get("rule_id"), str):
                        same = rules.setdefault(rule["rule_id"], [])
                        same += [] if rule in same else [rule]
        for key, rules in held.items():
            before, old = last.get(key, (None, {}))
            for name in rules.keys() | old.keys():
                a, b = old.get(name), rules.get(name)
                if a is None or b is None or any(x not in b for x in a) or any(x not in a for x in b):
                    out.append((i, *key, name, "added" if a is None else "removed" if b is None else "changed", before))
            last[key] = (i, rules)
    return out


def test_rules_are_compared_as_values(spark):
    # Made-up documents.
    table = '"entity": "e", "table": "t"'
    bodies = ['[{%s, "rules": [{"rule_id": "a", "max": 1, "w": [1, 2]}, {"rule_id": "b"}]}]' % table,
              '[{%s, "rules": [{"w": [1, 2], "max": 1.0, "rule_id": "\\u0061"}]}, {%s, "rules": [{"rule_id": "b"}, {"rule_id": "b"}]}]' % (table, table),
              '[{%s, "rules": "none"}' % table, '{"entity": "e"}',
              '[{%s, "rules": [{"rule_id": "a", "max": 1, "w": [2, 1]}, {"rule_id": 7}, 3]}, {"entity": "e", "table": null}]' % table,
              '[{%s}]' % table]
    docs = [(i, datetime(2024, 1, 1 + i), b) for i, b in enumerate(bodies)]
    got = sorted(tuple(r) for r in rule_changes(spark.createDataFrame(docs, SCHEMA)).collect())
    assert got == [(0, "e", "t", "a", "added", None), (0, "e", "t", "b", "added", None), (4, "e", "t", "a", "changed", 1),
                   (4, "e", "t", "b", "removed", 1), (5, "e", "t", "a", "removed", 4)]
    assert rule_changes(spark.createDataFrame([], SCHEMA)).count() == 0
