"""Language of web pages, from text, markup and address together.

Character trigrams give the likelihood of a page's text in each language. The
language declared in the markup multiplies it. What remains open is settled by
priors: how the other pages of the same host speak, smoothed by the pages under
the same address suffix, and those by all pages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwarden.llm.html_extraction import main_text
from listwarden.llm.tables import look_up, sample_ids, saved, small_side

BUCKETS = 1 << 15
_OTHER = re.compile(r"[\W\d_]+")


def trigram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of a text's letter trigrams, in lower case, with one space between words."""
    letters = _OTHER.sub(" ", f" {text or ''} ".lower())
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint64(15))) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of trigram buckets per language."""

    languages: tuple[str, ...]
    logs: np.ndarray

    def likelihood(self, text: str | None, weight: float = 50.0) -> np.ndarray:
        """Log-likelihood per language; as neighbouring trigrams aren't independent, all count as ``weight`` at most."""
        found = trigram_buckets(text)
        if not len(found):
            return np.zeros(len(self.languages))
        total = self.logs[:, found].mean(1) * min(len(found), weight)
        return total - total.max()


def train_text_model(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                     max_rows: int = 5_000) -> TextModel:
    """Fit trigram counts on at most ``max_rows`` labelled documents, those whose keys have the smallest hashes."""
    def count(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BUCKETS, np.int64)
        for value in group["_text"]:
            total += np.bincount(trigram_buckets(value), minlength=BUCKETS)
        return pd.DataFrame({"_label": [group["_label"].iloc[0]], "counts": [total]})

    known = docs.where(F.col(label).isNotNull())
    chosen = known.join(small_side(sample_ids(known, key, max_rows), max_rows), key, "left_semi")
    rows = (chosen.select(F.col(label).alias("_label"), F.col(text).alias("_text"), F.pmod(F.xxhash64(key), F.lit(16)).alias("_part"))
            .groupBy("_label", "_part").applyInPandas(count, "_label string, counts array<long>").collect())
    languages = tuple(sorted({r["_label"] for r in rows}))
    counts = np.array([np.sum([r["counts"] for r in rows if r["_label"] == name], axis=0) for name in languages], float)
    counts = counts.reshape(len(languages), BUCKETS) + 0.1
    return TextModel(languages, np.log(counts / counts.sum(1, keepdims=True)))


def _shares(weights: list[Column]) -> list[Column]:
    total = sum(weights[1:], weights[0])
    return [w / total for w in weights]


def identify_languages(pages: DataFrame, model: TextModel, key: str = "page_id", url: str = "url", html: str = "html",
                       trust: float = 0.9, host_weight: float = 5.0, suffix_weight: float = 20.0) -> DataFrame:
    """Per page: key, host, declared language, most probable language and its probability.

    ``trust`` is the chance that a declared language is right; undeclared and
    unknown ones change nothing. A page's own evidence is taken out of its host's
    counts. ``host_weight`` and ``suffix_weight`` are the pages' worth of the
    wider prior in each narrower one. Null or empty pages are judged by their
    address alone; pages without a valid address share the empty host. Without
    any language in the model the answer is null.
    """
    names = model.languages
    if not names:
        return pages.select(key, F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("declared"),
                            F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))

    @F.pandas_udf("array<double>")
    def likelihoods(values: pd.Series) -> pd.Series:
        return values.map(lambda h: model.likelihood(main_text(h)))

    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1), F.lit("")))
    start_tag = F.regexp_extract(F.regexp_replace(F.coalesce(html, F.lit("")), r"(?s)<!--.*?-->", ""), r"(?i)<html(?=[\s>/])[^>]*", 0)
    declared = F.lower(F.regexp_extract(start_tag, r"(?i)\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    seen = pages.select(F.col(key).alias("_key"), host.alias("host"), declared.alias("declared"), likelihoods(html).alias("logs"))
    wrong = (1 - trust) / max(len(names) - 1, 1)
    weights = [F.exp(F.col("logs")[i]) * F.when(~F.col("declared").isin(*names), 1.0).when(F.col("declared") == n, trust).otherwise(wrong)
               for i, n in enumerate(names)]
    evidence = saved(seen.select("_key", "host", "declared", F.array(*_shares(weights)).alias("own")), "language-evidence")

    def sums(table: DataFrame, by: Column, name: str, column: str) -> DataFrame:
        return (table.groupBy(by.alias(name)).agg(F.sum("pages").alias("pages"), F.count("*").alias("rows"),
                                                  *(F.sum(F.col(column)[i]).alias(f"s{i}") for i in range(len(names))))
                .select(name, "pages", "rows", F.array(*(f"s{i}" for i in range(len(names)))).alias(f"{name}_sums")))

    hosts = saved(sums(evidence.withColumn("pages", F.lit(1)), F.col("host"), "host", "own"), "language-hosts")
    hosts = hosts.withColumn("suffix", F.substring_index("host", ".", -1))
    suffixes = saved(sums(hosts.drop("rows"), F.col("suffix"), "suffix", "host_sums"), "language-suffixes")
    everything = suffixes.agg(*(F.sum(F.col("suffix_sums")[i]) for i in range(len(names)))).first()
    total = sum(x or 0.0 for x in everything) + len(names)
    base = [((x or 0.0) + 1) / total for x in everything]

    wide = suffixes.select("suffix", "rows", F.array(*((F.col("suffix_sums")[i] + suffix_weight * b) / (F.col("pages") + suffix_weight)
                                                       for i, b in enumerate(base))).alias("wide"))
    narrow = look_up(hosts.drop("rows"), wide, "suffix", "wide", "rows", hosts.count())
    known = saved(narrow.select("host", "pages", F.struct("pages", "host_sums", "wide").alias("prior")), "language-priors")
    joined = look_up(evidence, known, "host", "prior", "pages", evidence.count())
    final = _shares([F.col("own")[i] * (F.greatest(F.col("prior.host_sums")[i] - F.col("own")[i], F.lit(0.0))
                                        + host_weight * F.col("prior.wide")[i]) for i in range(len(names))])
    best = F.array_max(F.array(*(F.struct(p.alias("probability"), F.lit(n).alias("language")) for p, n in zip(final, names))))
    return (joined.select(F.col("_key").alias(key), "host", "declared", best.alias("_best"))
            .select(key, "host", "declared", "_best.language", "_best.probability"))
