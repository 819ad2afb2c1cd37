"""Name similarity scorers, each ``(Column, Column) -> Column`` returning a double in [0, 1].

Levenshtein and cosine run as built-in expressions inside whole-stage codegen.
For screening, where one party name meets every name of its block, a vectorised
bit-parallel Levenshtein scores a whole (names x names) block inside a task.
Jaro-Winkler and Double Metaphone have no Spark built-in; they run as Arrow-batched
pandas UDFs (the phonetic code is computed once per distinct name, not per pair).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .phonetic import double_metaphone


def levenshtein_score(a: Column, b: Column) -> Column:
    """1 - distance / max(length); 0 when either side is empty."""
    longest = F.greatest(F.length(a), F.length(b))
    score = F.lit(1.0) - F.levenshtein(a, b).cast("double") / longest.cast("double")
    return F.when((F.length(a) == 0) | (F.length(b) == 0), F.lit(0.0)).otherwise(score)


def jaro_winkler(s1: str, s2: str, prefix_weight: float = 0.1, max_prefix: int = 4,
                 boost_threshold: float = 0.7) -> float:
    """Standard Jaro-Winkler similarity; 0 when either string is empty."""
    if not s1 or not s2:
        return 0.0
    if s1 == s2:
        return 1.0
    l1, l2 = len(s1), len(s2)
    window = max(max(l1, l2) // 2 - 1, 0)
    used = [False] * l2
    m1 = []
    for i, c in enumerate(s1):
        lo, hi = max(0, i - window), min(l2, i + window + 1)
        for j in range(lo, hi):
            if not used[j] and s2[j] == c:
                used[j] = True
                m1.append(c)
                break
    m = len(m1)
    if m == 0:
        return 0.0
    m2 = [s2[j] for j in range(l2) if used[j]]
    transpositions = sum(1 for x, y in zip(m1, m2) if x != y) / 2.0
    jaro = (m / l1 + m / l2 + (m - transpositions) / m) / 3.0
    if jaro <= boost_threshold:
        return jaro
    prefix = 0
    for x, y in zip(s1[:max_prefix], s2[:max_prefix]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * prefix_weight * (1.0 - jaro)


@F.pandas_udf(T.DoubleType())
def _jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    cache: dict[tuple[str, str], float] = {}
    out = []
    for x, y in zip(a, b):
        key = (x or "", y or "")
        v = cache.get(key)
        if v is None:
            v = jaro_winkler(*key)
            cache[key] = v
        out.append(v)
    return pd.Series(out, dtype="float64")


def jaro_winkler_score(a: Column, b: Column) -> Column:
    """Jaro-Winkler (prefix weight 0.1, up to 4 prefix characters, boost above 0.7)."""
    return _jaro_winkler_udf(a, b)


@F.pandas_udf(T.StringType())
def _metaphone_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: double_metaphone(v)[0], na_action="ignore")


def metaphone_code(c: Column) -> Column:
    """Primary Double Metaphone code of the whole string ('' for empty)."""
    return _metaphone_udf(c)


def phonetic_score_from_codes(code_a: Column, code_b: Column) -> Column:
    """1.0 when both primary codes are equal and non-empty, else 0.0."""
    same = (code_a == code_b) & (F.length(code_a) > 0)
    return F.when(same, F.lit(1.0)).otherwise(F.lit(0.0))


def phonetic_score(a: Column, b: Column) -> Column:
    """Double Metaphone agreement of two strings (encodes per pair; prefer codes per name)."""
    return phonetic_score_from_codes(metaphone_code(a), metaphone_code(b))


def cosine_score(a: Column, b: Column) -> Column:
    """Cosine of two double arrays; 0 for a zero, NULL or empty vector; NULL for unequal lengths."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, v: acc + v * v))
    degenerate = a.isNull() | b.isNull() | (F.size(a) == 0) | (F.size(b) == 0) | (na == 0) | (nb == 0)
    return (F.when(degenerate, F.lit(0.0))
             .when(F.size(a) != F.size(b), F.lit(None).cast("double"))
             .otherwise(dot / (na * nb)))


SCORERS: dict[str, Callable[[Column, Column], Column]] = {
    "levenshtein": levenshtein_score,
    "jaro_winkler": jaro_winkler_score,
    "phonetic": phonetic_score,
}


# Bit-parallel edit distance (Myers 1999, in Hyyrö's formulation for whole
# strings): one 64-bit word holds a pattern of up to 64 characters, and one text
# character advances the distances of every pattern position at once. Many pairs
# advance together as numpy arrays.
_WORD = 64
_ALL_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
_ONE = np.uint64(1)
# Pairs per step: keeps the working arrays of one step in the CPU cache.
_CHUNK_PAIRS = 1 << 14
# Cells of the bound matrix held at once (bounds task memory; fewer cells mean shorter, slower steps).
_BOUND_CELLS = 1 << 22
# Bounds are computed in single precision.
_SLACK = 1e-5
# How far below a text's highest bound its patterns are looked at, step by step.
_NEAR = (0.03, 0.1, np.inf)
# So few pairs are scored sooner than bounded.
_FEW_PAIRS = 4096
_GRAM_BITS = 512

PairScore = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _lengths(strings: list[str]) -> np.ndarray:
    return np.fromiter((len(s) for s in strings), dtype=np.int64, count=len(strings))


def _positions(lens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(lens)), lens)
    cols = np.arange(int(lens.sum())) - np.repeat(np.cumsum(lens) - lens, lens)
    return rows, cols


class _Coded:
    """Strings as rows of character numbers from a shared alphabet; ``blank`` fills the rest of a row."""

    def __init__(self, lens: np.ndarray, flat: np.ndarray, blank: int):
        self.lens, self.flat, self.blank = lens, flat, blank
        self.rows, self.cols = _positions(lens)
        self.codes = np.full((len(lens), max(int(lens.max(initial=0)), 4)), blank, dtype=np.int64)
        self.codes[self.rows, self.cols] = flat

    def masks(self) -> np.ndarray:
        """Per character and string, the positions (of the first 64) that hold it, as bits."""
        out = np.zeros((self.blank + 1, len(self.lens)), dtype=np.uint64)
        near = self.cols < _WORD
        np.bitwise_or.at(out, (self.flat[near], self.rows[near]), np.left_shift(_ONE, self.cols[near].astype(np.uint64)))
        return out


def _coded(texts: list[str], patterns: list[str]) -> tuple[_Coded, _Coded]:
    flat = np.frombuffer("".join([*texts, *patterns]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    alphabet, codes = np.unique(flat, return_inverse=True)
    tl, pl = _lengths(texts), _lengths(patterns)
    return _Coded(tl, codes[:tl.sum()], len(alphabet)), _Coded(pl, codes[tl.sum():], len(alphabet))


def _by_length(lens: np.ndarray, score: PairScore, dtype: type) -> PairScore:
    """Score pairs in chunks, those of short texts first, so that a chunk's steps stop at its own longest text."""
    def scored(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        out, order = np.empty(len(i), dtype), np.argsort(lens[i], kind="stable")
        for lo in range(0, len(i), _CHUNK_PAIRS):
            rows = order[lo:lo + _CHUNK_PAIRS]
            out[rows] = score(i[rows], j[rows])
        return out
    return scored


def _bit_parallel(t: _Coded, p: _Coded) -> PairScore:
    """Distances of chosen pairs, for patterns of at most 64 characters (texts of any length)."""
    masks, n = p.masks().ravel(), len(p.lens)
    tops = np.left_shift(_ONE, (np.clip(p.lens, 1, _WORD) - 1).astype(np.uint64))

    def distance(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        codes, tl, top, score = t.codes[i] * n + j[:, None], t.lens[i], tops[j], p.lens[j]
        pv, mv = np.full(len(i), _ALL_ONES), np.zeros(len(i), dtype=np.uint64)
        out, at = np.empty(len(i), np.int64), 0
        for k in range(int(tl.max(initial=0))):
            # Texts come sorted by length: those that have ended drop out at the front.
            if ended := int(np.searchsorted(tl, k, side="right")):
                out[at:at + ended], at = score[:ended], at + ended
                codes, tl, top, score, pv, mv = (x[ended:] for x in (codes, tl, top, score, pv, mv))
            eq = masks[codes[:, k]]
            xv = eq | mv
            xh = (((eq & pv) + pv) ^ pv) | eq
            ph = mv | ~(xh | pv)
            mh = pv & xh
            score = score + ((ph & top) != 0) - ((mh & top) != 0).astype(np.int64)
            ph = (ph << _ONE) | _ONE
            pv = (mh << _ONE) | ~(xv | ph)
            mv = ph & xv
        out[at:] = score
        return out

    return _by_length(t.lens, distance, np.int64)


def _edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _distances(texts: list[str], patterns: list[str], t: _Coded, p: _Coded) -> PairScore:
    """Levenshtein distances of chosen (text, pattern) pairs.

    Patterns up to 64 characters run bit-parallel; a longer pattern swaps roles
    with texts of up to 64 characters (the distance is symmetric), and only pairs
    where both sides are longer fall back to the plain dynamic programme.
    """
    forward, backward = _bit_parallel(t, p), _bit_parallel(p, t) if p.lens.max(initial=0) > _WORD else None

    def distance(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        if backward is None:
            out = forward(i, j)
        else:
            out, short = np.zeros(len(i), np.int64), p.lens[j] <= _WORD
            swapped = ~short & (t.lens[i] <= _WORD)
            out[short], out[swapped] = forward(i[short], j[short]), backward(j[swapped], i[swapped])
            for k in np.flatnonzero(~short & ~swapped):
                out[k] = _edit_distance(texts[i[k]], patterns[j[k]])
        # An empty side is all insertions: the other side's length.
        return np.where((t.lens[i] == 0) | (p.lens[j] == 0), t.lens[i] + p.lens[j], out)
    return distance


def _similarities(texts: list[str], patterns: list[str], t: _Coded, p: _Coded) -> PairScore:
    distance = _distances(texts, patterns, t, p)

    def score(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        longest = np.maximum(np.maximum(t.lens[i], p.lens[j]), 1).astype(np.float64)
        return np.where((t.lens[i] == 0) | (p.lens[j] == 0), 0.0, 1.0 - distance(i, j).astype(np.float64) / longest)
    return score


def _every_pair(texts: list[str], patterns: list[str], kernel: Callable[..., PairScore]) -> np.ndarray:
    i, j = np.divmod(np.arange(len(texts) * len(patterns)), max(len(patterns), 1))
    return kernel(texts, patterns, *_coded(texts, patterns))(i, j).reshape(len(texts), len(patterns))


def edit_distance_matrix(texts: list[str], patterns: list[str]) -> np.ndarray:
    """Levenshtein distance of every (text, pattern) pair, shape (len(texts), len(patterns))."""
    return _every_pair(texts, patterns, _distances)


def levenshtein_similarity_matrix(texts: list[str], patterns: list[str]) -> np.ndarray:
    """``1 - distance / max(length)`` per pair, 0 where either side is empty (as ``levenshtein_score``)."""
    return _every_pair(texts, patterns, _similarities)


def _prefix(t: _Coded, p: _Coded, i: np.ndarray, j: np.ndarray, most: int = 4) -> np.ndarray:
    """Length of the common prefix of chosen pairs, at most ``most``."""
    same = (t.codes[i, :most] == p.codes[j, :most]) & (t.codes[i, :most] != t.blank)
    return np.cumprod(same, axis=1).sum(axis=1)


def _boosted(jaro: np.ndarray, prefix: np.ndarray | int) -> np.ndarray:
    return np.where(jaro > 0.7, jaro + prefix * 0.1 * (1.0 - jaro), jaro)


def _bit_mask(n: np.ndarray) -> np.ndarray:
    """Low ``n`` bits set (n in 0..64)."""
    n = n.astype(np.uint64)
    return np.where(n >= np.uint64(_WORD), _ALL_ONES, (_ONE << np.minimum(n, np.uint64(_WORD - 1))) - _ONE)


def _jaro_winklers(texts: list[str], patterns: list[str], t: _Coded, p: _Coded) -> PairScore:
    """``jaro_winkler`` of chosen pairs; those with a pattern of over 64 characters go one by one.

    Matching is the same greedy scan: each text character takes the first unused
    equal pattern character inside the window, found as the lowest set bit of
    (positions holding that character) & (window) & ~(used).
    """
    masks = p.masks()

    def score(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        l1, l2, at = t.lens[i], p.lens[j], np.arange(len(i))
        window = np.maximum(np.maximum(l1, l2) // 2 - 1, 0)
        used, m = np.zeros(len(i), dtype=np.uint64), np.zeros(len(i), dtype=np.int64)
        # Matched text characters in text order, and how many there are so far.
        matched = np.full((len(i), int(l1.max(initial=0)) + 1), -1, dtype=np.int64)
        for k in range(int(l1.max(initial=0))):
            low = np.maximum(0, k - window)
            span = _bit_mask(np.maximum(np.minimum(l2, k + window + 1), low)) & ~_bit_mask(low)
            c = t.codes[i, k]
            free = masks[c, j] & span & ~used
            first = free & (~free + _ONE)
            used |= first
            matched[at, m] = c
            m += first != 0
        # Matched pattern characters in pattern order, compared with the text's.
        transposed, k = np.zeros(len(i), dtype=np.int64), np.zeros(len(i), dtype=np.int64)
        for q in range(min(int(l2.max(initial=0)), _WORD)):
            on = ((used >> np.uint64(q)) & _ONE) != 0
            transposed += on & (matched[at, k] != p.codes[j, q])
            k += on
        mf = m.astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            jaro = (mf / l1 + mf / l2 + (mf - transposed / 2.0) / mf) / 3.0
        return np.where(m == 0, 0.0, _boosted(jaro, _prefix(t, p, i, j)))

    short = _by_length(t.lens, score, np.float64)

    def scored(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        out, long = np.zeros(len(i)), p.lens[j] > _WORD
        out[~long] = short(i[~long], j[~long])
        out[long] = [jaro_winkler(texts[a], patterns[b]) for a, b in zip(i[long], j[long])]
        return out
    return scored


def jaro_winkler_similarity_matrix(texts: list[str], patterns: list[str]) -> np.ndarray:
    """``jaro_winkler(text, pattern)`` of every pair."""
    return _every_pair(texts, patterns, _jaro_winklers)


# The best of many names, without scoring them all: characters that two names
# share, counted for all pairs by one matrix product, bound every score from
# above. Only pairs whose bound reaches the best score found so far are scored.

def _numbered(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Numbers the equal keys of each row from 0."""
    both = rows * (keys.max(initial=0) + 1) + keys
    order = np.argsort(both)
    both, at = both[order], np.arange(len(rows))
    new = np.ones(len(rows), bool)
    new[1:] = both[1:] != both[:-1]
    out = np.empty(len(rows), np.int64)
    out[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return out


def _letters(t: _Coded, p: _Coded) -> tuple[np.ndarray, np.ndarray]:
    """0/1 rows whose products count the characters that two strings share, repeats included."""
    keys = [_numbered(c.rows, c.flat) * (c.blank + 1) + c.flat for c in (t, p)]
    columns = np.intersect1d(*keys)
    out = []
    for c, key in zip((t, p), keys):
        known = np.isin(key, columns)
        table = np.zeros((len(c.lens), len(columns)), np.float32)
        table[c.rows[known], np.searchsorted(columns, key[known])] = 1
        out.append(table)
    return out[0], out[1]


def _grams(c: _Coded) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring characters of each string as a set of bits, and how many fell on a bit already taken."""
    lens = c.lens + 1
    rows, cols = _positions(lens)
    padded = np.full((len(c.lens), c.codes.shape[1] + 2), c.blank, np.int64)
    padded[:, 1:-1] = c.codes
    gram = padded[rows, cols] * (c.blank + 1) + padded[rows, cols + 1]
    bit = ((gram * 31 + _numbered(rows, gram)) * 0x9E3779B1 >> 11) % _GRAM_BITS
    bits = np.zeros((len(lens), _GRAM_BITS // _WORD), np.uint64)
    np.bitwise_or.at(bits, (rows, bit // _WORD), np.left_shift(_ONE, (bit % _WORD).astype(np.uint64)))
    return bits, lens - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def _edit_limit(t: _Coded, p: _Coded) -> Callable[..., np.ndarray]:
    """A second upper bound of the Levenshtein similarity: one edit changes at most two pairs of neighbouring characters."""
    (a, lost_a), (b, lost_b) = _grams(t), _grams(p)

    def limit(i: np.ndarray, j: np.ndarray, shared: np.ndarray) -> np.ndarray:
        common = np.minimum(lost_a[i], lost_b[j])
        for lo in range(0, len(i), _CHUNK_PAIRS):
            part = slice(lo, lo + _CHUNK_PAIRS)
            common[part] += np.bitwise_count(a[i[part]] & b[j[part]]) @ np.ones(a.shape[1], np.uint16)
        longest = np.maximum(np.maximum(t.lens[i], p.lens[j]), 1)
        return 1.0 - np.maximum((longest + 2 - common) // 2, 0) / longest
    return limit


def _edit_bound(shared: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Characters that aren't shared each cost an edit."""
    return shared * np.minimum(1 / np.maximum(l1, 1), 1 / np.maximum(l2, 1))


def _jaro_bound(shared: np.ndarray, l1: np.ndarray, l2: np.ndarray, prefix: np.ndarray | int = 4) -> np.ndarray:
    """All shared characters match, none out of order."""
    jaro = (shared * (1 / np.maximum(l1, 1) + 1 / np.maximum(l2, 1)) + 1) / 3 + np.float32(_SLACK)
    return np.where(shared > 0, _boosted(jaro, prefix), 0)


def _jaro_limit(t: _Coded, p: _Coded) -> Callable[..., np.ndarray]:
    return lambda i, j, shared: _jaro_bound(shared, t.lens[i], p.lens[j], _prefix(t, p, i, j))


def _best(texts: list[str], patterns: list[str], kernel: Callable[..., PairScore], bound: Callable[..., np.ndarray],
          limits: Callable[..., Callable[..., np.ndarray]], digits: int | None) -> tuple[np.ndarray, np.ndarray]:
    t, p = _coded(texts, patterns)
    exact = kernel(texts, patterns, t, p)

    def score(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return exact(i, j) if digits is None else np.round(exact(i, j), digits)

    if len(texts) * len(patterns) <= _FEW_PAIRS:
        every = score(*np.divmod(np.arange(len(texts) * len(patterns)), len(patterns))).reshape(len(texts), len(patterns))
        return every.argmax(axis=1), every.max(axis=1)
    limit, (a, b) = limits(t, p), _letters(t, p)
    l1, l2 = t.lens.astype(np.float32)[:, None], p.lens.astype(np.float32)[None, :]
    at, top = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    step = max(1, _BOUND_CELLS // len(patterns))
    for lo in range(0, len(texts), step):
        shared = a[lo:lo + step] @ b.T
        upper = bound(shared, l1[lo:lo + step], l2)
        found, tried, highest = np.full(len(upper), -1.0), [], upper.max(axis=1)
        # Each text meets the patterns near its own highest bound first. It then mostly knows a close one, which rules out the others.
        above = np.full(len(upper), np.inf, np.float32)
        for near in _NEAR:
            least = np.maximum(highest - near, found - _SLACK).astype(np.float32)
            if not (least < above).any():
                break
            flat = np.flatnonzero((upper >= least[:, None]) & (upper < above[:, None]))
            i, j = np.divmod(flat, len(patterns))
            high = np.minimum(limit(lo + i, j, shared.ravel()[flat]), upper.ravel()[flat])
            order, done, size = np.argsort(-high), 0, 2 * len(upper)
            while done < len(order):
                k = order[done:done + size]
                if high[k[0]] < found.min() - _SLACK:
                    break
                k = k[high[k] >= found[i[k]] - _SLACK]
                tried.append((i[k], j[k], score(lo + i[k], j[k])))
                np.maximum.at(found, i[k], tried[-1][2])
                done, size = done + size, 2 * size
            above = np.minimum(above, least)
        i, j, scores = (np.concatenate(c) for c in zip(*tried))
        order = np.lexsort((j, -scores, i))
        first = order[np.searchsorted(i[order], np.arange(len(upper)))]
        at[lo:lo + len(upper)], top[lo:lo + len(upper)] = j[first], scores[first]
    return at, top


def best_levenshtein(texts: list[str], patterns: list[str], digits: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Per text the place of the first pattern with the highest Levenshtein similarity, and that similarity.

    The result is that of scoring every pair; ``digits`` rounds scores before they are compared.
    """
    return _best(texts, patterns, _similarities, _edit_bound, _edit_limit, digits)


def best_jaro_winkler(texts: list[str], patterns: list[str], digits: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``best_levenshtein`` for the Jaro-Winkler similarity."""
    return _best(texts, patterns, _jaro_winklers, _jaro_bound, _jaro_limit, digits)


def best_levenshtein_in_any_order(texts: list[str], patterns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``best_levenshtein`` where each pair counts as written or with sorted words, whichever is higher.

    The order of words changes neither lengths nor shared characters, so both orders have one first bound.
    """
    ordered = [[" ".join(sorted(s.split(" "))) for s in side] for side in (texts, patterns)]
    coded = _coded(*ordered)

    def higher(written: Callable[..., np.ndarray], by_word: Callable[..., np.ndarray]) -> Callable[..., np.ndarray]:
        return lambda *pairs: np.maximum(written(*pairs), by_word(*pairs))

    def kernel(texts: list[str], patterns: list[str], t: _Coded, p: _Coded) -> PairScore:
        return higher(_similarities(texts, patterns, t, p), _similarities(*ordered, *coded))

    return _best(texts, patterns, kernel, _edit_bound, lambda t, p: higher(_edit_limit(t, p), _edit_limit(*coded)), None)
