"""Personal data in text: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns give the base spans. A character tagger, trained on spans those
patterns label in a bounded sample, adds what a pattern misses, such as a phone
number without its country code. It reads overlapping windows around digits and
``@`` (no kind does without both), and each character takes its tag from the
window that shows most of its surroundings. A checksum or a count of digits
confirms every added span.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwarden.llm import sequence_tagger
from listwarden.llm.tables import sample_ids, small_side

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
MARKS = "@._%+-() ,:;/\n"
CLASSES = len(MARKS) + 6
TAGS = 2 * len(KINDS) + 1
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_EVIDENCE = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether a number carries a right check digit."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), 0))
        free = domain.end() if domain else max(free, at + 1)
        at = text.find("@", free)
    return found


def _addresses(text: str) -> list[Span]:
    found = []
    for run in _DOTTED.finditer(text):
        parts, at = run[0].split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            end = at + sum(map(len, parts[k:k + 4])) + 3
            if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in parts[k:k + 4])):
                found.append((at, end, 1))
            at = end + 1
    return found


def base_spans(text: str) -> list[Span]:
    """Every match of the four patterns, by start, then kind."""
    found = (_emails(text) if "@" in text else []) + _addresses(text)
    for kind, pattern in ((2, _CARD), (3, _PHONE)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15:
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def character_classes(text: str) -> np.ndarray:
    """One small integer per character: digit, lower, upper, other, white space, or one of a few marks."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    table = np.full(129, CLASSES - 2)
    table[48:58], table[97:123], table[65:91], table[9:14] = 1, 2, 3, CLASSES - 1
    for k, mark in enumerate(MARKS):
        table[ord(mark)] = 4 + k
    table[128] = 0
    return table[np.minimum(codes, 128)]


def labelled_windows(text: str, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training windows of one text: one per base span at a varying place, and one without any.

    Every second phone number loses its country code, so that the tagger learns
    to do without it.
    """
    rng, spans, out = np.random.default_rng(seed), base_spans(text), []
    for start, end, kind in spans:
        if kind == 3 and rng.random() < 0.5 and (code := re.match(r"\+[0-9]{1,3}[ -]", text[start:end])):
            text = text[:start] + " " * code.end() + text[start + code.end():]
    classes, tags = character_classes(text), np.zeros(len(text), np.int8)
    for start, end, kind in spans:
        while text[start] == " ":
            start += 1
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    places = [s - int(rng.integers(0, WINDOW - 40)) for s, _, _ in spans] + [int(rng.integers(0, max(1, len(text) - WINDOW)))]
    for at in places:
        at = max(0, min(at, len(text) - WINDOW))
        if at + WINDOW <= len(text):
            out.append((classes[at:at + WINDOW], tags[at:at + WINDOW]))
    return out


def tagged_spans(text: str, params: sequence_tagger.Params, windows_at_once: int = 2048) -> list[Span]:
    """Spans the tagger sees in ``text``, whatever its length."""
    areas: list[list[int]] = []
    for m in _EVIDENCE.finditer(text):
        if areas and m.start() - STRIDE <= areas[-1][1]:
            areas[-1][1] = m.end() + STRIDE
        else:
            areas.append([m.start() - STRIDE, m.end() + STRIDE])
    if not areas:
        return []
    classes = np.pad(character_classes(text), WINDOW, constant_values=CLASSES - 1)
    starts = np.concatenate([np.arange(a - STRIDE // 2, b, STRIDE) for a, b in areas])
    tags = np.zeros(len(text) + 2 * WINDOW, np.int8)
    middle = np.arange(STRIDE // 2, STRIDE // 2 + STRIDE)
    for k in range(0, len(starts), windows_at_once):
        at = starts[k:k + windows_at_once, None] + WINDOW
        seen = sequence_tagger.decode(params, classes[np.clip(at + np.arange(WINDOW), 0, len(classes) - 1)])
        tags[np.clip(at + middle, 0, len(tags) - 1)] = seen[:, middle]
    tags = tags[WINDOW:WINDOW + len(text)]
    kinds = (tags + 1) // 2
    edges = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | (tags % 2 == 1))
    ends = np.append(edges[1:], len(text))
    return [(int(s), int(e), int(kinds[s]) - 1) for s, e in zip(edges, ends) if kinds[s]]


def confirmed(text: str, span: Span) -> Span | None:
    """A tagged span without its edges of white space and marks, if its kind's own rule holds."""
    start, end, kind = span
    while start < end and text[start] in " ,.:;\n":
        start += 1
    while end > start and text[end - 1] in " ,.:;\n":
        end -= 1
    if text[max(0, start - 1):start].isdigit() or text[end:end + 1].isdigit():
        return None
    part = text[start:end]
    digits = re.sub(r"[^0-9]", "", part)
    right = (bool(re.fullmatch(r"[^\s@]{1,64}@[^\s@]+\.[^\s@]+", part)) if kind == 0
             else bool(_addresses(part)) if kind == 1
             else 12 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2
             else 9 <= len(digits) <= 15 and bool(re.fullmatch(r"[0-9(][0-9() .-]*[ ).-][0-9() .-]*[0-9]", part)))
    return (start, end, kind) if right else None


def find_personal_data(text: str | None, params: sequence_tagger.Params | None) -> tuple[list[Span], list[Span]]:
    """The base spans, and all spans with those that only the tagger found; they never overlap a base span."""
    if not text or not _EVIDENCE.search(text):
        return [], []
    base = base_spans(text)
    taken = np.zeros(len(text) + 1, bool)
    for start, end, _ in base:
        taken[start:end] = True
    more = []
    for span in tagged_spans(text, params) if params else []:
        if not taken[span[0]:span[1]].any() and (good := confirmed(text, span)):
            more.append(good)
    return base, sorted(base + more, key=lambda s: (s[0], s[2]))


def train_tagger(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_docs: int = 20_000,
                 max_windows: int = 3_000, epochs: int = 12) -> sequence_tagger.Params | None:
    """Fit the tagger on windows from a fixed sample of ``docs``; None if it holds no personal data.

    The sample is the ``sample_docs`` keys with the smallest hashes. At most
    ``max_windows`` windows of 96 characters reach the driver.
    """
    @F.pandas_udf("array<struct<x:binary,y:binary>>")
    def windows(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"x": x.astype(np.int8).tobytes(), "y": y.tobytes()}
                                    for x, y in labelled_windows(t, len(t))])

    chosen = docs.select(key, text).join(small_side(sample_ids(docs, key, sample_docs), sample_docs), key, "left_semi")
    rows = (chosen.where(F.col(text).rlike("[0-9@]")).select(F.explode(windows(F.col(text))).alias("w")).select("w.*")
            .orderBy(F.xxhash64("x"), "x", "y").limit(max_windows).collect())
    if not rows:
        return None
    x, y = (np.stack([np.frombuffer(r[c], np.int8) for r in rows]) for c in "xy")
    return sequence_tagger.train(x.astype(np.int64), y.astype(np.int64), CLASSES, TAGS, epochs=epochs) if y.any() else None


def scan_personal_data(docs: DataFrame, params: sequence_tagger.Params | None, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, base matches per kind, a digest of the base spans, and all spans.

    Offsets count code points, ends are exclusive. Null or empty texts have no
    spans. Rows are read one by one; repeated rows give repeated results.
    """
    def written(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in spans)

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [find_personal_data(t, params) for t in texts]
        counts = {f"n_{name}": [sum(s[2] == k for s in base) for base, _ in found] for k, name in enumerate(KINDS)}
        return pd.DataFrame({**counts, "base_sha256": [hashlib.sha256(written(b).encode()).hexdigest() for b, _ in found],
                             "spans": [written(spans) for _, spans in found]})

    return docs.select(key, scan(F.col(text)).alias("_found")).select(key, "_found.*")
