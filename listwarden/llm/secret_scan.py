"""Credentials in text, including those spread over several parts.

Three patterns are reported wherever they match: assignments to names such as
``password``, access-key identifiers, and long hexadecimal strings. An opaque
string, a user name or an endpoint alone proves nothing. Such weak parts are
joined by interval with the parts near them and reported only where the parts of
one credential stand together, also in texts without any of the three patterns.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "opaque", "user", "endpoint")
STRONG = 3
_KEYWORD = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)
_VALUE = re.compile(r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+={0,2}(?![A-Za-z0-9+/=])")
_USER = re.compile(r"(?:user(?:name)?|login|client_id|account)[\"']?\x20*[:=]\x20*[\"']?[\w.@-]{2,}", re.I | re.A)
_ENDPOINT = re.compile(r"(?<![a-z0-9+])[a-z0-9+]{2,}+://[^\s\"'<>]{4,}|(?:host|endpoint|server)[\"']?\x20*[:=]\x20*"
                       r"[\"']?[A-Za-z0-9.-]{4,}(?::\d{2,5})?", re.A)

Span = tuple[int, int, int]


def assignments(text: str) -> list[Span]:
    """Assignments of a value of six characters or more to a secret's name."""
    found, at = [], 0
    while key := _KEYWORD.search(text, at):
        value = _VALUE.match(text, key.end())
        at = value.end() if value else key.start() + 1
        if value and value.end() - value.start(1) >= 6:
            found.append((key.start(), value.end(), 0))
    return found


def strong_spans(text: str) -> list[Span]:
    """Every match of the three patterns that count on their own, by start, then kind."""
    found = assignments(text)
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


class _Places:
    """Spans that can be asked whether one of them lies near another span, also where they overlap."""

    def __init__(self, spans: list[Span]) -> None:
        spans = sorted(spans)
        self.starts = [s for s, _, _ in spans]
        self.ends = list(accumulate((e for _, e, _ in spans), max))

    def near(self, part: Span, scope: int) -> bool:
        """Whether at most ``scope`` characters lie between ``part`` and one of the spans."""
        n = bisect_right(self.starts, part[1] + scope)
        return n > 0 and self.ends[n - 1] >= part[0] - scope

    def overlap(self, part: Span) -> bool:
        """Whether ``part`` shares a character with one of the spans."""
        return self.near(part, -1)

    def cover(self, part: Span) -> bool:
        """Whether one of the spans holds all of ``part``."""
        n = bisect_right(self.starts, part[0])
        return n > 0 and self.ends[n - 1] >= part[1]


def opaque_strings(text: str) -> list[Span]:
    """Long strings of lower case, upper case and digits, whole, however long."""
    return [(m.start(), m.end(), 3) for m in _OPAQUE.finditer(text)
            if re.search(r"[a-z]", m[0]) and re.search(r"[A-Z]", m[0]) and re.search(r"\d", m[0])]


def linked_parts(text: str, strong: list[Span], scope: int) -> list[Span]:
    """Weak parts within ``scope`` characters of parts that complement them.

    An opaque string needs an access identifier nearby, or both a user name and
    an endpoint. A user name or an endpoint needs a secret: an assignment, or an
    opaque string linked before.
    """
    known = _Places(strong)
    opaque = [p for p in opaque_strings(text) if not known.cover(p)]
    holders = [s for s in strong if s[2] == 0]
    if not opaque and not holders:
        return []
    users = [(m.start(), m.end(), 4) for m in _USER.finditer(text)]
    endpoints = [(m.start(), m.end(), 5) for m in _ENDPOINT.finditer(text)]
    access, named, served = _Places([s for s in strong if s[2] == 1]), _Places(users), _Places(endpoints)

    def complete(part: Span) -> bool:
        """Whether a user name and an endpoint stand by; a piece of either is no secret, but a value given in an address is."""
        return (named.near(part, scope) and served.near(part, scope) and not named.overlap(part)
                and (text[part[0] - 1:part[0]] in ("=", ":") or not served.overlap(part)))

    secrets = [p for p in opaque if access.near(p, scope) or complete(p)]
    held = _Places(holders + secrets)
    return secrets + [p for p in users + endpoints if not known.overlap(p) and held.near(p, scope)]


def written(spans: list[Span], kinds: tuple[str, ...] = KINDS) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kinds[k]}:{s}:{e}" for s, e, k in spans)


def find_secrets(text: str | None, scope: int = 200) -> tuple[list[Span], list[Span]]:
    """The spans that count on their own, and all spans with the linked weak parts, in order."""
    if not text:
        return [], []
    strong = strong_spans(text)
    return strong, sorted(strong + linked_parts(text, strong, scope), key=lambda s: (s[0], s[2]))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """One row per row of ``docs``: its key, matches per pattern, a digest of the strong spans, and all spans.

    Offsets count code points, ends are exclusive. Null or empty texts have no
    spans. Rows are read one by one; repeated rows give repeated results.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [find_secrets(t, scope) for t in texts]
        counts = {f"n_{KINDS[k]}": [sum(s[2] == k for s in strong) for strong, _ in found] for k in range(STRONG)}
        return pd.DataFrame({
            **counts, "base_sha256": [hashlib.sha256(written(strong).encode()).hexdigest() for strong, _ in found],
            "spans": [written(spans) for _, spans in found]})

    return docs.select(key, scan(F.col(text)).alias("_found")).select(key, "_found.*")


def redact_secrets(docs: DataFrame, text: str = "text", scope: int = 200, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mark``; all rows and columns stay."""
    def redacted(value: str | None) -> str | None:
        _, spans = find_secrets(value, scope)
        parts, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                parts += [value[at:start], mark]
            at = max(at, end)
        return "".join(parts) + value[at:] if spans else value

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redacted)

    return docs.withColumn(text, redact(F.col(text)))
