"""Quality scores learned from preferences between documents.

A labelled good document is preferred to a labelled bad one. The Bradley-Terry
model gives each document a strength, linear in its features, and the odds that
one is preferred are the exponential of the difference of strengths; so the
model is fitted by logistic loss on differences of features. All labelled documents
are dealt out to groups, each group fits weights, and the model has their mean. The
strength below which as many training documents lie as there are bad ones is the
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.documents import held_out, lineage_cut, read_documents, read_labels
from monthwise.operators.position import global_positions

#: Labelled documents that are compared with each other, about.
GROUP_DOCUMENTS = 4000
#: Where a group would have fewer good or bad ones than this, they go to several groups.
LEAST_OF_A_KIND = 50
PAIR_BUCKETS = 1024
_STEPS, _PAIRS, _RATE, _SHRINK = 400, 512, 0.05, 1e-4
#: Bytes of text, and texts, whose features are built at once.
_BYTES_AT_ONCE, _TEXTS_AT_ONCE = 1 << 20, 1024


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in parts that are small enough to build features of."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(texts):
        before = total[begin - 1] if begin else 0
        fits = int(np.searchsorted(total, before + _BYTES_AT_ONCE, "right"))
        end = max(begin + 1, min(begin + _TEXTS_AT_ONCE, fits))
        yield texts.take(pa.array(np.arange(begin, end)))  # a copy: not all text functions heed offsets
        begin = end


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of hashed byte pairs, of distinct words, and log length.

    Null and empty texts have a row of zeros. Memory grows with the size of all texts
    together, so callers pass few at a time.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    n = len(texts)
    out = np.zeros((n, PAIR_BUCKETS + 2), np.float32)
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8).astype(np.int64)
    if len(data):
        owner = np.repeat(np.arange(n), sizes)
        pair = (data[:-1] * 263 + data[1:] * 71) % PAIR_BUCKETS
        inside = owner[:-1] == owner[1:]
        counts = np.bincount((owner[:-1] * PAIR_BUCKETS + pair)[inside], minlength=n * PAIR_BUCKETS)
        out[:, :PAIR_BUCKETS] = np.sqrt(counts.reshape(n, -1) / np.maximum(sizes, 1)[:, None])
    words = pc.ascii_split_whitespace(texts)
    number = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = words.flatten().dictionary_encode()
    codes = np.repeat(np.arange(n), number) * (len(coded.dictionary) + 1) + coded.indices.to_numpy()
    distinct = np.bincount(np.unique(codes) // (len(coded.dictionary) + 1), minlength=n)
    out[:, -2] = np.where(sizes > 0, distinct / np.maximum(number, 1), 0)
    out[:, -1] = np.log1p(sizes) / 10
    return out


@dataclass(frozen=True)
class PreferenceModel:
    weights: np.ndarray
    threshold: float
    scale: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1; 0.5 and more is above the threshold."""
        strength = np.concatenate([np.zeros(0), *(text_features(part) @ self.weights for part in _parts(texts))])
        return 1 / (1 + np.exp(-np.clip((strength - self.threshold) / self.scale, -30, 30)))


def fit_weights(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the features with which good documents beat bad ones; there must be some of both."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(features.shape[1])
    draw = np.random.default_rng(7)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        gap = features[draw.choice(better, _PAIRS)].astype(np.float64) - features[draw.choice(worse, _PAIRS)]
        wrong = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
        slope = -(wrong @ gap) / _PAIRS + _SHRINK * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def mean_weights(chosen: DataFrame, good: int, bad: int, group_documents: int = GROUP_DOCUMENTS) -> np.ndarray:
    """Mean of the weights that groups of the documents ``chosen`` (doc_id, text, good) give.

    The groups follow from doc_id, so the result doesn't depend on how rows are stored.
    A rare kind is put into several groups, so that each has some of both.
    """
    groups = ceil((good + bad) / group_documents)
    times = [min(groups, ceil(LEAST_OF_A_KIND * groups / n)) for n in (good, bad)]

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        kind = table["good"].to_numpy()
        if kind.all() or not kind.any():
            return pa.table({"n": pa.array([], pa.int64()), "weights": pa.array([], pa.list_(pa.float64()))})
        features = np.concatenate([text_features(part) for part in _parts(table["text"].combine_chunks())])
        return pa.table({"n": [len(table)], "weights": [fit_weights(features, kind).tolist()]})

    dealt = chosen.withColumn("_group", F.explode(F.sequence(F.lit(0), F.when(F.col("good"), times[0]).otherwise(times[1]) - 1)))
    fitted = (dealt.withColumn("_group", F.pmod(F.xxhash64("doc_id") + F.col("_group"), F.lit(groups)))
              .groupBy("_group").applyInArrow(fit, "n long, weights array<double>").collect())  # one row per group
    fitted.sort()
    return np.average([row["weights"] for row in fitted], axis=0, weights=[row["n"] for row in fitted])


def train_on_labels(docs: DataFrame, labels: DataFrame) -> PreferenceModel:
    """Fit on all labelled documents that are not held out. With one kind only, all score 0.5 or more."""
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg((F.min("quality") == 1).alias("good")))
    chosen = lineage_cut(docs.sparkSession, docs.select("doc_id", "text").where(~held_out(F.col("doc_id")))
                         .join(known.hint("merge"), "doc_id"), "labelled_documents")  # labels grow with the documents
    number = {row["good"]: row["n"] for row in chosen.groupBy("good").agg(F.count("*").alias("n")).collect()}
    if len(number) < 2:
        return PreferenceModel(np.zeros(PAIR_BUCKETS + 2), 0.0, 1.0)
    weights = mean_weights(chosen, number[True], number[False])

    @F.arrow_udf("double")
    def strength(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(text_features(part) @ weights for part in _parts(texts))]))

    ordered = global_positions(chosen.select("doc_id", strength("text").alias("strength")), "strength", "doc_id")
    edge = F.when(F.col("position").between(number[False] - 1, number[False]), F.col("strength"))
    found = ordered.agg(F.avg(edge).alias("threshold"), F.stddev_pop("strength").alias("spread")).first()
    return PreferenceModel(weights, found["threshold"], found["spread"] / 4 or 1.0)


def quality_score(model: PreferenceModel, text: str = "text") -> Column:
    """The model's score of a text column; null texts score as empty ones."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all ``documents``."""
    docs = read_documents(spark, base_dir)
    model = train_on_labels(docs, read_labels(spark, base_dir))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
