"""Fields of the DQ framework's log rows: the source table key and the JSON payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTRACT_TABLE_SUFFIX = "_pd_contract"
PAYLOAD_KEY = "ctt_cms_contract_number"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def is_json(text: Column) -> Column:
    """Whether a text is one whole JSON value by the strict rules; false for NULL."""
    # As the only element of an array, a text parses only if it is one whole JSON value.
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce(F.size(wrapped) == 1, F.lit(False))


def payload_contract_number(output: Column) -> Column:
    """Top-level contract number of a payload: a JSON string's text unchanged, a JSON number's
    digits; NULL for an absent key, JSON null, a nested key, NULL or invalid JSON."""
    return F.when(is_json(output), F.get_json_object(output, f"$.{PAYLOAD_KEY}"))


def is_contract_warning(fwk_entity_id: Column, table_key: Column | str | None = None) -> Column:
    """Source name ends with ``<table_key>_pd_contract`` (case-sensitive); any key when None."""
    if table_key is None:
        return fwk_entity_id.endswith(CONTRACT_TABLE_SUFFIX)
    key = F.lit(table_key) if isinstance(table_key, str) else table_key
    return fwk_entity_id.endswith(F.concat(key, F.lit(CONTRACT_TABLE_SUFFIX)))


def source_table_key(fwk_entity_id: Column) -> Column:
    """The ``<table_key>`` of a ``dqf_<layer>_<table_key>_pd_contract`` source name, else NULL."""
    key = F.regexp_extract(fwk_entity_id, r"^dqf_[^_]+_(.+)_pd_contract$", 1)
    return F.when(key != "", key)
