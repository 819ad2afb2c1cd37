"""Document quality learned from preference pairs (Bradley-Terry).

A good and a poor document form a pair in which the good one should win. The
chance that it does is the logistic function of the difference of two linear
scores, whose weights are fitted to such pairs; every labelled document is in at
least one. A quantile of the labelled scores, the share of poor documents, gives
the score at which a document is kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwarden.llm.tables import saved

FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "pipes", "other_marks", "sentence_marks", "line_length",
            "distinct_words", "distinct_lines", "top_word", "marked_words", "repeated_pairs", "empty")


def features(text: str | None) -> list[float]:
    """Numbers that describe a text's form, not its topic: shares of character kinds, repetition, lengths."""
    words = text.split() if text else []
    if not words:
        return [0.0] * (len(FEATURES) - 1) + [1.0]
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = np.bincount(np.minimum(codes, 128), minlength=129) / (len(codes) + 20)  # a few characters alone say little
    upper, digits = kinds[65:91].sum(), kinds[48:58].sum()
    marks = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()
    sentence = kinds[[33, 44, 46, 63]].sum()
    lines = [line for line in text.split("\n") if line.strip()]
    _, counts = np.unique(np.array([hash(w) for w in words]), return_counts=True)
    pairs = len(set(zip(words, words[1:])))
    n = len(words)
    return [np.log1p(n), min(len(text) / n, 30) / 10, upper, digits, kinds[[35, 36, 37, 38, 42, 64]].sum(), kinds[124],
            marks - sentence, sentence, np.log1p(len(text) / len(lines)) / 5, len(counts) / n, len(set(lines)) / len(lines),
            (counts.max() - 1) / n, sum(not w[-1].isalnum() for w in words) / (n + 10), 1 - pairs / max(n - 1, 1) if n > 1 else 0.0, 0.0]


@dataclass(frozen=True)
class QualityModel:
    """Weights of standardised features, the score that separates keeping from rejecting, and a scale."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    scale: float
    keep_from: float = 0.3

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -8, 8)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.standard(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``keep_from`` lies at the quantile cut."""
        shift = np.log(self.keep_from / (1 - self.keep_from))
        return 1 / (1 + np.exp(-np.clip((self.raw(x) - self.cut) * self.scale + shift, -30, 30)))


def deal_pairs(rows: DataFrame, good: int, poor: int, per_task: int = 20_000) -> DataFrame:
    """Differences ``d`` (good less poor) of opponents' features, with every row of ``good`` and ``x`` in at least one pair.

    Rows meet by chance in groups that hold about 200 rows of the rarer kind. A
    group with too many of the other kind is cut, and each part gets the rarer ones.
    """
    groups = max(1, min(good, poor) // 200)
    parts = max(1, -(-max(good, poor) // (groups * per_task)))
    rare, place = F.col("good") == F.lit(good <= poor), F.xxhash64("key", "x")
    every = F.sequence(F.lit(0), F.lit(parts - 1))
    dealt = rows.select("good", "x", F.pmod(place, F.lit(groups)).alias("_group"),
                        F.explode(F.when(rare, every).otherwise(F.array(F.pmod(F.xxhash64("x", "key"), F.lit(parts)).cast("int")))).alias("_part"))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        is_good = group["good"].to_numpy(bool)
        if is_good.all() or not is_good.any():
            return pd.DataFrame({"d": []}, dtype=object)
        x = np.stack(group["x"].to_numpy())
        n = max(is_good.sum(), (~is_good).sum())
        return pd.DataFrame({"d": list(np.resize(x[is_good], (n, x.shape[1])) - np.resize(x[~is_good], (n, x.shape[1])))})

    return dealt.groupBy("_group", "_part").applyInPandas(meet, "d array<double>")


def fit_pairs(pairs: DataFrame, size: int, steps: int = 25, penalty: float = 1e-3) -> np.ndarray:
    """Weights that make the good document of each pair win, by Newton steps on the logistic loss.

    Every step reads all pairs; each task returns the sums of its own.
    """
    def sums_at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(2 + size + size * size)
            for d in (np.stack(b["d"].to_numpy()) for b in batches if len(b)):
                lead = np.clip(d @ weights, -30, 30)
                lose = 1 / (1 + np.exp(lead))
                total += np.concatenate([[len(d), np.log1p(np.exp(-lead)).sum()], d.T @ lose, ((d.T * (lose * (1 - lose))) @ d).ravel()])
            yield pd.DataFrame({"s": [total]})

        total = np.sum([r["s"] for r in pairs.mapInPandas(add, "s array<double>").collect()], axis=0)
        n = max(total[0], 1)
        return (total[1] / n + penalty / 2 * weights @ weights, total[2:2 + size] / n - penalty * weights,
                total[2 + size:].reshape(size, size) / n + penalty * np.eye(size))

    weights, step = np.zeros(size), np.zeros(size)
    loss, slope, curve = sums_at(weights)
    for _ in range(steps):
        step = np.linalg.solve(curve, slope)
        while (found := sums_at(weights + step))[0] > loss + 1e-12 and np.abs(step).max() > 1e-6:
            step = step / 2
        weights, (loss, slope, curve) = weights + step, found
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  keep_from: float = 0.3) -> QualityModel:
    """Fit a model on all labelled documents.

    Rows without key or label are passed over. Features, pairs and scores stay in
    tables; only their sums reach the driver. With labels of one kind only there is
    nothing to compare: every document then scores the same, above ``keep_from``.
    """
    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    size = len(FEATURES)
    marked = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg((F.max(label) == 1).alias("good"))
    rows = saved(docs.select(F.col(key).alias("key"), described(text).alias("x")).join(marked, "key"), "quality-features")
    entries = [F.col("x")[i] for i in range(size)]
    found = rows.agg(F.count("*"), F.count_if("good"), *map(F.avg, entries), *map(F.stddev_pop, entries)).first()
    n, good = found[0], found[1]
    mean, spread = np.array(found[2:2 + size], float), np.array(found[2 + size:], float)
    if good in (0, n):
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), -1.0, 1.0, keep_from)
    model = QualityModel(mean, spread + 1e-3, np.zeros(size), 0.0, 1.0, keep_from)

    @F.pandas_udf("array<double>")
    def standard(x: pd.Series) -> pd.Series:
        return pd.Series(list(model.standard(np.stack(x.to_numpy()))))

    rows = saved(rows.select("key", "good", standard("x").alias("x")), "quality-rows")
    weights = fit_pairs(saved(deal_pairs(rows, good, n - good), "quality-pairs"), size)
    raw = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    scores = rows.select(raw.alias("raw"))
    low, scale = scores.agg(F.percentile_approx("raw", (n - good) / n, 100_000), F.stddev_pop("raw")).first()
    high = scores.where(F.col("raw") > low).agg(F.min("raw")).first()[0]
    cut = low if high is None else (low + high) / 2
    return replace(model, weights=weights, cut=cut, scale=4 / (scale + 1e-9))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 per row, from the text alone; null texts count as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(len(texts), len(FEATURES))))

    return docs.withColumn(score, scored(F.col(text)))


def held_out(key: str, folds: int = 5):
    """Rows kept from training: those whose key, as text, has a CRC-32 divisible by ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0
