"""Byte-level byte-pair encoding from a table of ranks.

A piece of text starts as single bytes. Again and again the leftmost pair of
neighbours with the lowest rank becomes one token. A segment tree over the byte
positions holds each pair's rank, so the next merge stands at its root, and a
merge changes only the leaves of the merged pair and its live neighbours: a few
updates along one path each. Pieces of similar length are merged together, one
step of all trees at a time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from monthwise.llm.documents import read_documents, text_slices
from monthwise.llm.tokens import REMEMBERED_WORDS, TEXT_AT_ONCE, ChunkedEncoder, packed_ids, tokenizer_file

#: Cuts a text into pieces that are encoded separately; belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int64(1) << 62
#: Tree cells held at once.
_CELLS = 1 << 21


class RankTable:
    """Tokens by rank, and the rank that a pair of tokens merges to."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``_NONE`` where it is no token or a side is missing (-1)."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], _NONE)


def _merge(table: RankTable, pieces: list[bytes], width: int) -> list[list[int]]:
    """Merge pieces of at most ``width`` bytes, a power of two."""
    n = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    ids = np.full((n, width + 1), -1, np.int64)  # the last column stands for the end
    data = np.frombuffer(b"".join(pieces), np.uint8)
    row = np.repeat(np.arange(n), lengths)
    column = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ids[row, column] = table.single[data]
    after = np.repeat(np.minimum(np.arange(1, width + 2), width)[None], n, axis=0)
    after = np.where(after >= lengths[:, None], width, after)
    before = np.repeat(np.arange(-1, width)[None], n, axis=0)

    def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(rank == _NONE, _NONE, rank * width + at)  # of equal ranks the leftmost is less

    tree = np.full((n, 2 * width), _NONE, np.int64)
    tree[:, width:] = leaf(table.rank(ids[:, :-1], ids[:, 1:]), np.arange(width))
    level = width
    while level > 1:
        level //= 2
        tree[:, level: 2 * level] = np.minimum(tree[:, 2 * level: 4 * level: 2], tree[:, 2 * level + 1: 4 * level: 2])

    def update(rows: np.ndarray, at: np.ndarray, value: np.ndarray | np.int64) -> None:
        node = at + width
        tree[rows, node] = value
        while width > 1 and node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    live = np.flatnonzero(tree[:, 1] < _NONE)
    while len(live):
        rank, at = np.divmod(tree[live, 1], width)
        gone = after[live, at]
        following = after[live, gone]
        ids[live, at], ids[live, gone] = rank, -1
        after[live, at], before[live, following] = following, at
        update(live, gone, _NONE)
        update(live, at, leaf(table.rank(rank, ids[live, following]), at))
        left = np.flatnonzero(before[live, at] >= 0)
        if len(left):
            rows, at, rank = live[left], before[live, at][left], rank[left]
            update(rows, at, leaf(table.rank(ids[rows, at], rank), at))
        live = live[tree[live, 1] < _NONE]
    kept = ids[:, :-1] >= 0
    ends = np.cumsum(kept.sum(axis=1))
    flat = ids[:, :-1][kept].tolist()
    return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


def merge_pieces(table: RankTable, pieces: list[bytes]) -> list[list[int]]:
    """Token ids of each piece."""
    result: list[list[int]] = [[]] * len(pieces)
    widths = np.array([1 << max(len(p) - 1, 0).bit_length() for p in pieces], np.int64)
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width).tolist()
        step = max(1, _CELLS // width)
        for begin in range(0, len(chosen), step):
            some = chosen[begin: begin + step]
            for i, ids in zip(some, _merge(table, [pieces[i] for i in some], width)):
                result[i] = ids
    return result


@lru_cache(maxsize=2)
def rank_table(path: str) -> RankTable:
    return RankTable(path)


@lru_cache(maxsize=2)
def byte_pair_encoder(path: str, pattern: str = SPLIT_PATTERN) -> ChunkedEncoder:
    """Encoder for a file of ranks, one per worker and file."""
    table, split = rank_table(path), regex.compile(pattern)
    known: dict[str, bytes] = {}

    def encode(chunks: list[str]) -> list[bytes]:
        pieces = [split.findall(chunk) for chunk in chunks]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list({p for found in pieces for p in found if p not in known})
        known.update(zip(new, map(packed_ids, merge_pieces(table, [p.encode() for p in new]))))
        return [b"".join([known[p] for p in found]) for found in pieces]

    return ChunkedEncoder(encode)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Ids of every text, and the bytes that decoding them gives: doc_id, ids, decoded.

    A null text counts as empty and has no ids.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = rank_table(ranks_path).tokens
        for batch in text_slices(batches, TEXT_AT_ONCE):
            ids, lengths = byte_pair_encoder(ranks_path)(batch["text"])
            ends = np.append(0, np.cumsum(lengths))
            flat = ids.tolist()
            decoded = [b"".join([tokens[i] for i in flat[a:b]]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        rows, "doc_id long, ids array<int>, decoded binary")


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode all ``documents``; describe the ids and the decoded bytes."""
    return encode_texts(read_documents(spark, base_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken")).selectExpr(
        "doc_id", "CAST(size(ids) AS BIGINT) AS n_tokens", "sha2(array_join(ids, ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256")
