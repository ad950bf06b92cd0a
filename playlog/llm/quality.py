"""Quality classifier trained on the votes of heuristic labellers.

Simple heuristics look at every text and each votes good, bad or nothing. They overlap
and err, so expectation-maximisation estimates, from the counts of all vote
patterns over all texts, how often each labeller is right and how likely each pattern
belongs to a good text. Those posterior labels train a logistic scorer on hashed byte
trigrams and the heuristics' own measures, which then scores every whole text.

Every text takes part in the training, in one pass. The scorer is fitted by one Newton step from
zero, which needs only sums: of the features by vote pattern (at most 3 to the number of labellers) and of their products. Tasks add
these up, so what is shuffled and what reaches the driver doesn't grow with the texts.

A text without words (null, empty, white space) scores 0 and is rejected. Rows are
scored by themselves: repeated rows score alike, and columns of any name pass through.
Without any text there is nothing to learn from, and the result is empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.sources.tables import table_path

#: Hashed trigram features.
BUCKETS = 1024
#: Penalty on the squared weights of the scaled features.
PENALTY = 0.03
#: Least score of a text that stays.
LEAST_SCORE = 0.75

#: Each labeller's measure, with the values from which it votes bad and up to which good.
LABELLERS = {
    "capitals among letters": (0.4, 0.15),
    "symbols among visible characters": (0.04, 0.005),
    "words that repeat the one before": (0.3, 0.05),
    "bars among words": (0.15, 0.01),
    "lines without an end mark": (0.7, 0.3),
    "most frequent word": (0.5, 0.2),
}
_SYMBOLS = list(b"#$%&*!@~^<>={}\\")


def measures(text: str) -> np.ndarray:
    """The labellers' measures, each from 0 to 1, of a text with words."""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    words = text.split()
    upper = counts[65:91].sum()
    letters = upper + counts[97:123].sum()
    visible = counts[33:].sum()
    lines = [line for line in text.split("\n") if line.strip()]
    open_lines = sum(line.rstrip()[-1] not in ".!?:;\"'" for line in lines)
    same = sum(a == b for a, b in zip(words, words[1:], strict=False))
    top = Counter(words).most_common(1)[0][1] if len(words) > 20 else 0
    parts = (
        (upper, letters), (counts[_SYMBOLS].sum(), visible), (same, len(words)),
        (counts[124], len(words)), (open_lines, len(lines)), (top, len(words)),
    )
    return np.array([min(1.0, a / max(b, 1)) for a, b in parts])


def votes(measured: np.ndarray) -> str:
    """One letter for each labeller: ``b`` for bad, ``g`` for good, ``-`` for neither."""
    limits = LABELLERS.values()
    return "".join("b" if m >= bad else "g" if m <= good else "-" for m, (bad, good) in zip(measured, limits, strict=True))


def features(text: str, measured: np.ndarray) -> np.ndarray:
    """Shares of hashed byte trigrams, then the labellers' measures."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    hashed = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) >> 22
    shares = np.bincount(hashed, minlength=BUCKETS)[:BUCKETS] / max(len(hashed), 1)
    return np.append(shares, measured)


def label_model(patterns: list[str], counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of *good* for each vote pattern, and each labeller's accuracy.

    The labellers' votes are taken as independent given the class.
    """
    seen = np.array([["bg-".index(v) for v in p] for p in patterns])
    onehot = np.eye(3)[seen]
    good = np.where((seen == 0).any(axis=1), 0.2, 0.9)
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        rates = np.einsum("cp,plv->clv", weight, onehot) + 1.0
        rates /= rates.sum(axis=2, keepdims=True)
        prior = weight.sum(axis=1) / counts.sum()
        log = np.log(prior + 1e-9) + np.einsum("plv,clv->pc", onehot, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    right = prior[0] * rates[0, :, 0] + prior[1] * rates[1, :, 1]
    voted = (prior[:, None] * rates[:, :, :2].sum(axis=2)).sum(axis=0)
    return good, right / voted


def train(good: np.ndarray, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Weights, and a bias at the end, of a logistic scorer for soft labels.

    ``good`` is the label of each vote pattern, ``counts`` and ``sums`` are its texts and
    the sum of their features. ``products`` sums the features' products over all texts.
    """
    total = counts.sum()
    mean = sums.sum(axis=0) / total
    spread = np.sqrt(np.maximum(np.diag(products) / total - mean**2, 0)) + 1e-4
    alike = (products / total - np.outer(mean, mean)) / np.outer(spread, spread)
    slope = good @ (sums - counts[:, None] * mean) / spread / total
    weights = np.linalg.solve(alike / 4 + PENALTY * np.eye(len(mean)), slope) / spread
    return np.append(weights, 4 * (good @ counts / total - 0.5) - weights @ mean)


def _sums(texts: DataFrame) -> DataFrame:
    """Sums over all texts: ``key``, ``texts`` and ``total``.

    The key is a vote pattern, with the sum of its texts' features, or the number of a
    feature, with the sums of its products with itself and all later ones.
    """
    columns = "key string, texts bigint, total array<double>"
    size = BUCKETS + len(LABELLERS)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums, products = Counter(), {}, np.zeros((size, size))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch["text"].iloc[at : at + 500]
                measured = [measures(t) for t in part]
                rows = np.stack([features(t, m) for t, m in zip(part, measured, strict=True)])
                products += rows.T @ rows
                patterns = np.array([votes(m) for m in measured])
                for pattern in set(patterns.tolist()):
                    own = rows[patterns == pattern]
                    counts[pattern] += len(own)
                    sums[pattern] = sums.get(pattern, 0) + own.sum(axis=0)
        if sums:
            yield pd.DataFrame({"key": list(sums), "texts": [counts[p] for p in sums], "total": list(sums.values())})
            lines = [products[i, i:] for i in range(size)]
            yield pd.DataFrame({"key": [str(i) for i in range(size)], "texts": counts.total(), "total": lines})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.stack(group["total"]), axis=0)
        return pd.DataFrame({"key": group["key"].iloc[:1], "texts": group["texts"].sum(), "total": [total]})

    tasks = 2 * texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(tasks).mapInPandas(add_up, columns).groupBy("key").applyInPandas(merge, columns)


def fit(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Train the scorer on posterior labels of the heuristics' votes, over all texts."""
    texts = docs.where(F.col(text_col).rlike(r"\S")).select(F.col(text_col).alias("text"))
    found = _sums(texts).toPandas()
    if found.empty:
        return np.zeros(BUCKETS + len(LABELLERS) + 1)
    numbered = found["key"].str.isdigit()
    products = np.zeros((BUCKETS + len(LABELLERS),) * 2)
    for key, total in zip(found["key"][numbered], found["total"][numbered], strict=True):
        products[int(key), int(key) :] = products[int(key) :, int(key)] = total
    patterns = found[~numbered].sort_values("key")
    counts = patterns["texts"].to_numpy(float)
    good, _ = label_model(list(patterns["key"]), counts)
    return train(good, counts, np.stack(patterns["total"]), products)


def score(text: Column, weights: np.ndarray) -> Column:
    """How likely each text is a good one, from 0 to 1."""

    def one(text: str | None) -> float:
        if not text or text.isspace():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(features(text, measures(text)) @ weights[:-1] + weights[-1], -30, 30))))

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(one).astype(float)

    return scores(text)


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` with a classifier trained on them; ``kept`` tells which stay."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scored = docs.select("doc_id", score(F.col("text"), fit(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= LEAST_SCORE)
