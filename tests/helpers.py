"""Plain-Python versions of the job rules, used to check the Spark jobs.

They follow the written rules row by row, with no Spark involved, so a
mismatch points at the Spark code.
"""

from __future__ import annotations

import json
import re
from collections import Counter

import pyarrow.parquet as pq

SORT_CODE = re.compile(r"^\s*[+-]?[0-9]+(_[0-9]+)*\s*$")
PAYMENT_KEYS = ("NM", "CDI", "AMT", "DAN", "DSN", "CAN", "CSN", "DT")


def rows_of(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def utf8(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def json_text(v):
    """A JSON value as Spark's from_json gives it for a string field."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_object(text):
    """The dict of a text that is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def decode_payment(value):
    obj = parse_object(utf8(value))
    if obj is None:
        return False, [None] * 8
    return True, [json_text(obj.get(k)) for k in PAYMENT_KEYS]


def valid_code(code):
    return code is not None and SORT_CODE.match(code) is not None


def ledger(debit, credit, indicator):
    if not (valid_code(debit) and valid_code(credit)):
        return None
    chosen = credit if indicator == "Credit" else debit
    last = [c for c in chosen if c in "0123456789"][-1]
    return "Unisys" if int(last) % 2 == 0 else "Sap"


def reject_reason(is_object, fields):
    if not is_object:
        return "malformed"
    if any(f is None for f in fields):
        return "missing_field"
    if not (valid_code(fields[4]) and valid_code(fields[6])):
        return "bad_sort_code"
    return None


def multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


def spark_rows(df) -> Counter:
    return multiset(tuple(r) for r in df.collect())
