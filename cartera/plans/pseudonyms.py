"""Drawdowns and clients for outside analysts, without names and person IDs.

A person's key is the HMAC-SHA256 of their ID under a secret.  Equal IDs have equal keys, so both
tables still join, and without the secret nobody can compute the key of an ID, not even by trying all
of them.  HMAC is two hashes over the secret's two pads, both built-in functions.

The pads stand in the query plan as values.  Keep plans and event logs of this job from analysts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.plans.cleaning import clean_loans, client_status

# Length of the block that SHA-256 works on, in bytes.
HASH_BLOCK = 64


def person_key(person_id: Column | str, secret: str) -> Column:
    """Pseudonym of an ID: 64 hexadecimal digits; NULL for NULL."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    message = (F.col(person_id) if isinstance(person_id, str) else person_id).cast("long").cast("string").cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymized_drawdowns(loans: DataFrame, secret: str) -> DataFrame:
    """Every drawdown, cleaned, with its borrower's key in place of the ID."""
    return clean_loans(loans).select(
        person_key("person_id", secret).alias("person_key"), "group_code", "opened_date", "amount", "writeoff_date", "writeoff_amount", "fee"
    )


def pseudonymized_clients(persons: DataFrame, loans: DataFrame, secret: str) -> DataFrame:
    """Every register row's key, city and status."""
    return client_status(persons, loans).select(person_key("client_id", secret).alias("person_key"), "city", "status")
