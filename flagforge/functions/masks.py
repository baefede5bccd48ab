"""Deterministic identifier masks built from slices of an MD5 hash.

The token for a value with hex digest ``h`` is ``'a' || h[3..10] || sep || h[4..12] || 'z'``
(1-based, inclusive slices) with the separator ``'xy'``; 21 characters in all. The masks are
unsalted and keep 40 hash bits, so they are pseudonyms for joining, not anonymisation; pass a
``salt`` to make tokens unlinkable to other unsalted outputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEPARATOR = "xy"
# Characters a well-formed VIN may hold: digits and upper-case letters except I, O and Q.
VALID_VIN_CLASS = "A-HJ-NPR-Z0-9"
IOQ_WARNING = "Warning Prio 2/VIN holds the letters I, O or Q"


def md5_token(value: Column, separator: Column | None = None, salt: str | None = None) -> Column:
    text = value.cast("string")
    if salt:
        text = F.concat(F.lit(salt), text)
    digest = F.md5(text)
    sep = separator if separator is not None else F.lit(DEFAULT_SEPARATOR)
    token = F.concat(F.lit("a"), F.substring(digest, 3, 8), sep, F.substring(digest, 4, 9), F.lit("z"))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(token)


def first_illegal_vin_char(vin: Column) -> Column:
    """First character outside the VIN alphabet, or NULL when there is none."""
    pattern = f"([^{VALID_VIN_CLASS}])"
    return F.when(vin.rlike(f"[^{VALID_VIN_CLASS}]"), F.regexp_extract(vin, pattern, 1))


def vin_token_keep_evidence(vin: Column, warning: Column, salt: str | None = None) -> Column:
    """As ``md5_token``, but for rows carrying the I/O/Q warning the separator is the first
    illegal character of the VIN, when it has one (giving a 20-character token)."""
    evidence = F.when(warning == F.lit(IOQ_WARNING), first_illegal_vin_char(vin))
    return md5_token(vin, F.coalesce(evidence, F.lit(DEFAULT_SEPARATOR)), salt)
