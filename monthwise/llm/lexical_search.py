"""Ranked lexical search over a corpus with a stored inverted index.

The index is cut into shards of a bounded amount of text. Within a shard, a term's
postings lie in compressed blocks, each with the highest impact that a document has
there. A search keeps the best documents of each query so far. Terms that can't lift a
document among them by themselves are non-essential: only documents with another term
are looked at, and a block of a non-essential term is decompressed only if its highest
impact could still bring one of them in. So the result is exact.

Scores are BM25 in whole numbers: every term counts its weight times
``10^9 tf / (1000 tf + 8 m)``, where m is 25 plus 75 times the document's length over the mean.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.documents import read_documents, text_slices
from monthwise.operators.ranking import top_k_per_group
from monthwise.session import fresh_dir

#: Postings in a block.
BLOCK = 128
#: Bytes of text that make one shard.
SHARD_BYTES = 16 << 20
#: Distinct terms of all queries that are searched in one pass through the index.
TERMS_AT_ONCE = 1_000_000

#: Each byte of a text as terms have it: ASCII letters in lower case, other ASCII signs as blanks.
_FOLDED = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32
                    for b in range(256)], np.uint8)


def _term_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes as terms have them, where terms start, and the text of each term."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    folded = _FOLDED[np.frombuffer(data or b"", np.uint8)[ends[0]: ends[-1]]]
    borders = ends - ends[0]
    starts = folded != 32
    apart = starts.copy()
    apart[1:] &= ~starts[:-1]
    first = borders[:-1][borders[:-1] < len(folded)]
    apart[first] = starts[first]
    at = np.flatnonzero(apart)
    return folded, at, np.searchsorted(borders, at, "right") - 1


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms, and for every term in the texts its code there and its text."""
    folded, at, owner = _term_starts(texts)
    inside = folded != 32
    place = np.cumsum(inside)[at] - 1 if len(at) else at
    offsets = np.append(place, np.count_nonzero(inside)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_string(), len(at), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(folded[inside]))])
    coded = terms.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), owner


def _packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as many 7-bit groups as each needs, and where each begins."""
    size = 1 + sum((values >= 1 << 7 * k).astype(np.int64) for k in range(1, 9))
    begin = np.cumsum(size) - size
    out = np.empty(int(size.sum()), np.uint8)
    for k in range(int(size.max(initial=0))):
        some = size > k
        out[begin[some] + k] = (values[some] >> 7 * k & 127) | np.where(size[some] > k + 1, 128, 0)
    return out, begin


def _unpacked(data: bytes) -> np.ndarray:
    groups = np.frombuffer(data, np.uint8)
    begin = np.append(0, np.flatnonzero(groups < 128)[:-1] + 1)
    place = np.arange(len(groups)) - np.repeat(begin, np.diff(np.append(begin, len(groups))))
    return np.add.reduceat((groups & 127).astype(np.int64) << 7 * place, begin)


@dataclass
class LexicalIndex:
    """``postings`` has one row per shard and term; the empty term holds the shard's doc_ids."""

    postings: DataFrame
    documents: int
    terms: int


_INDEX_SCHEMA = "shard long, term string, documents long, last array<int>, top array<bigint>, blocks array<binary>"


def _shard_rows(documents: int, terms: int):
    def shard(number: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        words, codes, owner = split_terms(batch["text"])
        n = len(batch)
        length = np.bincount(owner, minlength=n).astype(np.int64)
        m = 25 + 75 * length * documents // max(terms, 1)
        pair, tf = np.unique(codes * n + owner, return_counts=True)
        term, doc = pair // n, pair % n
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * m[doc])

        size = np.bincount(term, minlength=len(words))
        first = np.cumsum(size) - size
        blocks = -(-size // BLOCK)
        number_in_term = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begin = np.repeat(first, blocks) + number_in_term * BLOCK
        gap = np.diff(doc, prepend=0)
        gap[begin] = doc[begin]
        data, at = _packed(np.stack([gap, impact], axis=1).ravel())
        ends = np.append(begin[1:], len(doc))[: len(begin)]
        top = np.maximum.reduceat(impact, begin) if len(begin) else begin

        ids = pa.array([batch["doc_id"].to_numpy(zero_copy_only=False).astype("<i8").tobytes()], pa.binary())
        packed = pa.Array.from_buffers(pa.binary(), len(begin), [
            None, pa.py_buffer(np.append(at[2 * begin], len(data)).astype(np.int32)), pa.py_buffer(data)])
        lists = pa.array(np.concatenate([[0, 0], np.cumsum(blocks)]), pa.int32())
        with_ids = pa.array(np.append(0, 1 + np.append(0, np.cumsum(blocks))), pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(1 + len(words), number)), pa.concat_arrays([pa.array([""], pa.large_string()), words]).cast(pa.string()),
            pa.array(np.append(n, size)), pa.ListArray.from_arrays(lists, pa.array(doc[ends - 1].astype(np.int32))),
            pa.ListArray.from_arrays(lists, pa.array(top.astype(np.int64))),
            pa.ListArray.from_arrays(with_ids, pa.concat_arrays([ids, packed]))],
            names=["shard", "term", "documents", "last", "top", "blocks"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, SHARD_BYTES):
            yield shard(number, batch)
            number += 1

    return rows


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, SHARD_BYTES):
        owner = _term_starts(batch["text"])[2]
        yield pa.RecordBatch.from_arrays([pa.array([len(np.unique(owner))]), pa.array([len(owner)])], names=["documents", "terms"])


def build_index(docs: DataFrame, path: str | None = None) -> LexicalIndex:
    """Index the whole texts of ``docs`` in a new folder, by default below the shared work folder.

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A to Z are
    lower-cased. Null texts have no terms. Rows without a doc_id are left out; repeated
    rows are documents of their own.
    """
    spark = docs.sparkSession
    path = path or fresh_dir(spark, "lexical_index")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.select("text").mapInArrow(_sizes, "documents long, terms long").agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("terms"), F.lit(0)).alias("terms"))
    size.write.parquet(f"{path}/size")
    size = spark.read.parquet(f"{path}/size").first()
    texts.mapInArrow(_shard_rows(size["documents"], size["terms"]), _INDEX_SCHEMA).write.parquet(f"{path}/postings")
    return open_index(spark, path)


def open_index(spark: SparkSession, path: str) -> LexicalIndex:
    """An index that ``build_index`` has written."""
    size = spark.read.parquet(f"{path}/size").first()
    return LexicalIndex(spark.read.parquet(f"{path}/postings"), size["documents"], size["terms"])


class _Postings:
    """One term in one shard; blocks are decompressed when they are first needed."""

    def __init__(self, last: list[int], top: list[int], blocks: list[bytes]):
        self.last, self.top, self.blocks = np.array(last), np.array([*top, 0]), blocks
        self.highest = int(self.top.max())
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def open(self, numbers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Documents and impacts of these blocks."""
        new = [b for b in numbers if b not in self.opened]
        if new:
            pairs = _unpacked(b"".join(self.blocks[b] for b in new)).reshape(-1, 2)
            end = 0
            for b in new:
                begin, end = end, end + np.count_nonzero(np.frombuffer(self.blocks[b], np.uint8) < 128) // 2
                self.opened[b] = np.cumsum(pairs[begin:end, 0]), pairs[begin:end, 1]
        return [self.opened[b] for b in numbers]


def _search_shard(terms: list[tuple[int, _Postings]], n: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that score at least ``least``, and their scores."""
    terms = sorted(terms, key=lambda t: t[0] * t[1].highest)
    reach = np.cumsum([weight * postings.highest for weight, postings in terms])
    essential = int(np.searchsorted(reach, least))  # the terms before it stay below ``least`` together
    score = np.zeros(n, np.int64)
    for weight, postings in terms[essential:]:
        for doc, impact in postings.open(list(range(len(postings.blocks)))):
            score[doc] += weight * impact
    docs = np.flatnonzero(score)
    for k in range(essential - 1, -1, -1):
        weight, postings = terms[k]
        docs = docs[score[docs] + reach[k] >= least]
        block = np.searchsorted(postings.last, docs)
        hopeful = score[docs] + weight * postings.top[block] + (reach[k - 1] if k else 0) >= least
        docs, block = docs[hopeful], block[hopeful]
        for doc, impact in postings.open(np.unique(block[block < len(postings.blocks)]).tolist()):
            score[doc] += weight * impact
    docs = docs[score[docs] >= least]
    return docs, score[docs]


def _best_documents(queries: dict[int, dict[str, int]], k: int):
    """From index rows sorted by shard: the ``k`` best documents of each query that a task has seen."""
    best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in queries}

    def search(shard: dict[str, tuple]) -> None:
        ids = np.frombuffer(shard.pop("")[2][0], "<i8")
        postings = {term: _Postings(*columns) for term, columns in shard.items()}
        for item, weights in queries.items():
            terms = [(weight, postings[term]) for term, weight in weights.items() if term in postings]
            doc_ids, scores = best[item]
            least = max(int(scores[-1]), 1) if len(scores) == k else 1
            if sum(weight * p.highest for weight, p in terms) < least:
                continue
            docs, found = _search_shard(terms, len(ids), least)
            doc_ids, scores = np.append(doc_ids, ids[docs]), np.append(scores, found)
            order = np.lexsort((doc_ids, -scores))[:k]
            best[item] = doc_ids[order], scores[order]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = None, {}
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("shard", "term", "last", "top", "blocks"))):
                if row[0] != number and shard:
                    search(shard)
                    shard = {}
                number, shard[row[1]] = row[0], row[2:]
        if shard:
            search(shard)
        sizes = [len(ids) for ids, _ in best.values()]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.array(list(best), np.int64), sizes)),
            pa.array(np.concatenate([ids for ids, _ in best.values()])),
            pa.array(np.concatenate([scores for _, scores in best.values()]))], names=["item_id", "doc_id", "score"])

    return rows


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, SHARD_BYTES):
        words, codes, owner = split_terms(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(owner)), words.take(pa.array(codes)).cast(pa.string())],
                                         names=["item_id", "term"])


def search(index: LexicalIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each query (item_id, text): item_id, rank, doc_id, score.

    Only documents that share a term with the query are ranked; equal scores go by
    doc_id. Queries without terms or item_id give no rows; rows with the same item_id
    are one query with all their terms. Very many queries take several passes.
    """
    spark = queries.sparkSession
    texts = queries.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    path = fresh_dir(spark, "query_terms")
    (texts.mapInArrow(_query_terms, "item_id long, term string").groupBy("item_id", "term")
     .agg(F.count("*").alias("times")).write.parquet(path))
    terms = spark.read.parquet(path)
    passes = max(1, -(-terms.count() // TERMS_AT_ONCE))
    found = None
    for number in range(passes):
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        postings = index.postings.join(F.broadcast(part.select("term").distinct()), "term", "left_semi")
        frequency = postings.groupBy("term").agg(F.sum("documents").alias("df"))
        weighted: dict[int, dict[str, int]] = defaultdict(dict)
        for row in part.join(F.broadcast(frequency), "term").collect():  # at most about TERMS_AT_ONCE
            weight = math.floor(1000 * math.log((2 * index.documents + 2) / (2 * row["df"] + 1)))
            if weight:
                weighted[row["item_id"]][row["term"]] = weight * row["times"]
        if not weighted:
            continue
        shards = postings.unionByName(index.postings.where("term = ''")).select("shard", "term", "last", "top", "blocks")
        best = (shards.repartition("shard").sortWithinPartitions("shard")
                .mapInArrow(_best_documents(dict(weighted), k), "item_id long, doc_id long, score long"))
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    return top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], k, spread_by="doc_id").select(
        "item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents most like each ``benchmark`` item, out of all ``documents``."""
    return search(build_index(read_documents(spark, base_dir)), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


#: The same ranking in DuckDB SQL, term by term without an index.
BENCHMARK_NEIGHBOURS_SQL = r"""
WITH found AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
counted AS (SELECT doc_id, term, count(*) AS tf FROM found GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counted GROUP BY ALL),
size AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM counted, size GROUP BY term),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
  FROM asked JOIN counted USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), size GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""
