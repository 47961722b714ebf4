"""Language identification by a convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters of several widths slide
over a window; each keeps its strongest response, and a softmax layer turns the
responses into shares of the languages. A text gets the mean over its windows.
As a filter sees one of 256 bytes at each of its places, its response is a sum of
table entries, which needs no multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.documents import held_out, read_documents
from monthwise.operators.ranking import top_k_per_group

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Training documents of each language, and windows of each document, at most.
TRAINING_DOCUMENTS, TRAINING_WINDOWS = 600, 4
_EPOCHS, _BATCH, _RATE = 8, 64, 0.01
#: Windows filtered at once.
_AT_ONCE = 256
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, zero-padded, and the number of windows of each."""
    data = [t.encode() for t in texts]
    counts = np.array([-(-len(d) // WINDOW) for d in data], np.int64)
    padded = b"".join(d.ljust(int(n) * WINDOW, b"\0") for d, n in zip(data, counts))
    return _LOWER[np.frombuffer(padded, np.uint8)].reshape(-1, WINDOW), counts


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: place, byte, filter
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    @classmethod
    def new(cls, languages: list[str]) -> ByteNetwork:
        draw = np.random.default_rng(5)
        size = FILTERS * len(WIDTHS)
        return cls(languages, [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                   np.zeros(size, np.float32), draw.normal(0, 0.1, (size, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of every filter, and where it was."""
        strongest, where = [], []
        for width, table in zip(WIDTHS, self.filters):
            span = WINDOW - width + 1
            response = table[0].take(windows[:, :span], axis=0)
            for place in range(1, width):
                response += table[place].take(windows[:, place: place + span], axis=0)
            if places:
                where.append(response.argmax(axis=1))
            strongest.append(response.max(axis=1))
        return np.concatenate(strongest, axis=1) + self.bias, where

    def shares(self, hidden: np.ndarray) -> np.ndarray:
        energy = np.maximum(hidden, 0) @ self.dense + self.offset
        energy = np.exp(energy - energy.max(axis=1, keepdims=True))
        return energy / energy.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.shares(self.pooled(windows[i: i + _AT_ONCE])[0]) for i in range(0, len(windows), _AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Stochastic gradient descent with adaptive rates on the cross entropy."""
        draw = np.random.default_rng(11)
        weights = [*self.filters, self.bias, self.dense, self.offset]
        seen = [np.full_like(w, 1e-6) for w in weights]
        for _ in range(_EPOCHS):
            order = draw.permutation(len(windows))
            for begin in range(0, len(order), _BATCH):
                some = order[begin: begin + _BATCH]
                x, n = windows[some], len(some)
                hidden, where = self.pooled(x, places=True)
                error = self.shares(hidden)
                error[np.arange(n), labels[some]] -= 1
                error /= n
                back = (error @ self.dense.T) * (hidden > 0)
                slopes = []
                for k, (width, at) in enumerate(zip(WIDTHS, where)):
                    slope = np.zeros_like(self.filters[k])
                    part = back[:, k * FILTERS: (k + 1) * FILTERS]
                    for place in range(width):
                        byte = np.take_along_axis(x, at + place, axis=1)
                        np.add.at(slope[place], (byte, np.arange(FILTERS)[None]), part)
                    slopes.append(slope)
                slopes += [back.sum(axis=0), np.maximum(hidden, 0).T @ error, error.sum(axis=0)]
                for weight, past, slope in zip(weights, seen, slopes):
                    past += slope**2
                    weight -= _RATE * 5 * slope / np.sqrt(past)


def train_languages(docs: DataFrame) -> ByteNetwork | None:
    """Fit on a fixed sample of the documents with a language that are not held out; None without any."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").where(~held_out(F.col("doc_id"))).select("doc_id", "lang")
    # a language may hold most documents, so that its parts are ranked before the whole
    chosen = (top_k_per_group(labelled, ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], TRAINING_DOCUMENTS, spread_by="doc_id")
              .select("doc_id", F.col("lang").alias("_lang")).distinct())
    size, most = F.char_length("text"), TRAINING_WINDOWS
    # windows spread evenly over the text
    parts = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda i: F.substring(
        F.col("text"), (i * F.greatest(size - WINDOW, F.lit(0)) / most).cast("int") + 1, F.lit(WINDOW)))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "_lang", F.explode(F.array_distinct(parts)).alias("part"))
            .where("part RLIKE '\\\\p{L}'").toPandas().sort_values(["doc_id", "part"]))
    if rows.empty:
        return None
    languages = sorted(rows["_lang"].unique())
    windows, counts = text_windows(rows["part"].to_list())
    network = ByteNetwork.new(languages)
    network.fit(windows, np.repeat(np.searchsorted(languages, rows["_lang"].to_numpy(str)), counts))
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add lang_pred and score; ``und`` with score 0 for texts that are null or have no letter."""
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        language = np.full(len(texts), UNKNOWN, object)
        score = np.zeros(len(texts))
        lettered = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False))
        if network is not None and len(lettered):
            windows, counts = text_windows(texts.take(pa.array(lettered)).to_pylist())
            total = np.add.reduceat(network.predict(windows), np.cumsum(counts) - counts, axis=0, dtype=np.float64)
            mean = total / counts[:, None]
            best = mean.argmax(axis=1)
            language[lettered] = np.array(network.languages, object)[best]
            score[lettered] = np.clip(mean.max(axis=1), 0, 1)
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score)], ["lang_pred", "score"])

    found = docs.withColumn("_found", predict("text"))
    return found.select(*docs.columns, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of all ``documents``."""
    docs = read_documents(spark, base_dir)
    return identify(docs.select("doc_id", "text"), train_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
