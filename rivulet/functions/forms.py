"""URL-encoded form bodies (application/x-www-form-urlencoded)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_value(body: Column, key: str) -> Column:
    """Decoded value of the first ``key=value`` pair whose key equals ``key``.

    Pairs are split on '&' and at their first '='; a pair without '=' has an
    empty value.  '+' is a space, valid %XX escapes are UTF-8 bytes and
    invalid escapes such as %ZZ stay as written.  An absent key gives null.
    """
    pattern = "(?:^|&)" + _java_literal(key) + "(?:=([^&]*))?(?=&|$)"
    present = F.coalesce(body.rlike(pattern), F.lit(False))
    raw = F.regexp_extract(body, pattern, 1)
    return F.when(present, url_unquote_plus(raw))


def _java_literal(s: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in s)


def url_unquote_plus(raw: Column) -> Column:
    """'+' to space and %XX escapes to UTF-8; malformed escapes stay literal."""
    escaped = F.regexp_replace(raw, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(escaped)
