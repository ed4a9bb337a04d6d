"""Pseudonyms for texts that others must not read."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def pseudonym(text: Column, secret: str) -> Column:
    """A keyed digest (HMAC with SHA-256, as hex text) that stands for ``text``.

    Under one secret equal texts have equal pseudonyms and others differ.
    Without the secret a pseudonym can't be matched even by trying every
    possible text.  Two keys derived from the secret are part of the query's
    plan, so keep plans and event logs as safe as the secret.
    """
    if not secret:
        raise ValueError("a secret text is needed")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)
