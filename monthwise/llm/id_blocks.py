"""Compressed files of token ids.

Ids are cut into blocks of ``BLOCK_IDS``. Every block starts with empty models,
carries its own checksum and can be decoded alone. Within a block each id is
predicted by three models that learn as the block goes on:

* order 2: the id that last followed the same two ids,
* order 1: the id that last followed the same id,
* order 0: how often ids of each size class (bit length) occurred.

The first two give their predicted id a probability learned from how often slots
of the same confidence were right; where both name one id, their shares add up.
What they leave goes to the size classes, spread evenly inside a class. A range
coder turns the mixed probabilities into 32-bit words. All blocks of a batch
advance together, one id each per step, so the work is done on whole arrays.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.llm.documents import read_documents, text_slices
from monthwise.llm.tokens import TEXT_AT_ONCE, library_encoder, tokenizer_file
from monthwise.session import fresh_dir

BLOCK_IDS = 4096
#: Blocks coded at the same time; their tables take about 17 KB each.
LANES = 2048
#: A file row holds whole documents and is closed at this many ids.
SEGMENT_IDS = 64 * BLOCK_IDS

_HEADER = struct.Struct("<III")  # ids, words, crc32 of the ids as little-endian 32-bit integers
_SLOTS = 2048
_ONE = 1 << 15  # probability 1 of a predicted id
_MOST = _ONE - 2048  # the size classes always keep a sixteenth
_CLASSES = 17
_CLASS_ONE = 1 << 12
_U32, _U15, _U12 = np.uint64(32), np.uint64(15), np.uint64(12)
_LOW = np.uint64(1 << 32)


class _Mixer:
    """The models of many blocks, one column per block."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes, dtype=np.int64)
        self.slots = [np.zeros(lanes * _SLOTS, np.int32) for _ in range(2)]  # id | confidence << 16
        self.right = [np.full(16 * lanes, _ONE // 4, np.int32) for _ in range(2)]
        steps = np.arange(_CLASSES + 1, dtype=np.int32)[:, None]
        self.steps = steps
        self.classes = np.repeat(steps * (_CLASS_ONE // _CLASSES), lanes, axis=1).astype(np.int32)
        self.classes[-1] = _CLASS_ONE
        self.width = lanes
        self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def narrow(self, n: int) -> None:
        """Keep the first n blocks; the others have ended."""
        self.lane = self.lane[:n]
        self.classes = np.ascontiguousarray(self.classes[:, :n])
        self.before = self.before[0][:n], self.before[1][:n]

    def predict(self) -> None:
        """Ids that orders 2 and 1 expect, and the shares of probability they get."""
        one, two = self.before
        base = self.lane * _SLOTS
        self.at = (base + (((one * 40503) ^ (two * 30011)) >> 4) % _SLOTS, base + one % _SLOTS)
        self.entry = self.slots[0][self.at[0]], self.slots[1][self.at[1]]
        self.ids = self.entry[0] & 0xFFFF, self.entry[1] & 0xFFFF
        self.rate_at = [(e >> 16) * self.width + self.lane for e in self.entry]
        self.rate = [r[a] for r, a in zip(self.right, self.rate_at)]
        second = np.clip(self.rate[0], 32, _MOST - 32)
        first = np.clip(((_ONE - second) * self.rate[1]) >> 15, 1, _MOST - second)
        same = self.ids[0] == self.ids[1]
        self.second = second + same * first
        self.first = first - same * first

    def learn(self, ids: np.ndarray, size: np.ndarray) -> None:
        for order in range(2):
            hit = ids == self.ids[order]
            rate = self.rate[order]
            self.right[order][self.rate_at[order]] = rate + ((hit * _ONE - rate) >> 5)
            entry = self.entry[order]
            trust = entry >> 16
            kept = np.where(hit, np.minimum(trust + 1, 15), trust >> 1)
            self.slots[order][self.at[order]] = np.where(
                hit | (kept > 0), self.ids[order] | (kept << 16), ids | (1 << 16))
        goal = np.where(self.steps <= size, self.steps, self.steps + (_CLASS_ONE - _CLASSES))
        self.classes += (goal - self.classes) >> 5
        self.before = ids, self.before[0]


def _bit_lengths() -> np.ndarray:
    sizes = np.zeros(1 << 16, np.int64)
    for bit in range(16):
        sizes[1 << bit:] += 1
    return sizes


_SIZE_OF = _bit_lengths()


def _columns(lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Stretches of steps (from, to) in which the first n of the blocks, longest first, are live."""
    step = 0
    for end in np.unique(lengths):
        if end > step:
            yield step, int(end), int((lengths >= end).sum())
            step = int(end)


def _encode_lanes(ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Code the rows of ``ids`` (padded, longest first)."""
    lanes = len(lengths)
    model = _Mixer(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 63), np.uint64)
    room = int(lengths.max(initial=0)) + 4  # an id takes fewer than 32 bits
    words, at = np.zeros((lanes, room), np.uint64), np.zeros(lanes, np.int64)
    by_step = np.ascontiguousarray(ids.T)
    row = np.arange(lanes)
    for begin, end, n in _columns(lengths):
        model.narrow(n)
        lo, wide, pos, lane = low[:n].copy(), span[:n].copy(), at[:n].copy(), row[:n]
        for step in range(begin, end):
            x = by_step[step, :n]
            size = _SIZE_OF[x]
            model.predict()
            second, first = model.second, model.first
            is_second = x == model.ids[0]
            is_first = (x == model.ids[1]) & ~is_second
            escaped = ~(is_second | is_first)
            both = second + first
            part = wide >> _U15
            start = np.where(is_second, 0, np.where(is_first, second, both)).astype(np.uint64)
            share = np.where(is_second, second, np.where(is_first, first, _ONE - both)).astype(np.uint64)
            added, wide = part * start, part * share
            cut = size * n + lane
            bottom = model.classes.ravel()[cut]
            share = (model.classes.ravel()[cut + n] - bottom).astype(np.uint64)
            part = wide >> _U12
            bits = np.maximum(size - 1, 0)
            inside = (part * share) >> bits.astype(np.uint64)
            offset = part * bottom.astype(np.uint64) + inside * (x - ((size > 0) << bits)).astype(np.uint64)
            added += np.where(escaped, offset, 0)
            wide = np.where(escaped, inside, wide)
            model.learn(x, size)
            after = lo + added
            carry = np.flatnonzero(after < lo)
            if len(carry):
                words[carry, pos[carry] - 1] += np.uint64(1)
            small = wide < _LOW
            words[lane, pos] = after >> _U32
            shift = small * _U32
            lo, wide, pos = after << shift, wide << shift, pos + small
        low[:n], span[:n], at[:n] = lo, wide, pos
    words[row, at], words[row, at + 1] = low >> _U32, low & np.uint64(0xFFFFFFFF)
    for k in range(room - 1, 0, -1):  # carries that wait in the words
        words[:, k - 1] += words[:, k] >> _U32
    packed = words.astype("<u4")
    return [packed[i, : at[i] + 2].tobytes() for i in range(lanes)]


def _decode_lanes(payloads: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    """The ids of blocks (longest first), as padded rows."""
    lanes = len(lengths)
    model = _Mixer(lanes)
    room = max(map(len, payloads), default=0) + 2
    words = np.zeros((lanes, room), np.uint64)
    for i, payload in enumerate(payloads):
        words[i, : len(payload)] = payload
    code = (words[:, 0] << _U32) | words[:, 1]
    span, at, row = np.full(lanes, (1 << 63), np.uint64), np.full(lanes, 2), np.arange(lanes)
    out = np.zeros((int(lengths.max(initial=0)), lanes), np.int64)
    for begin, end, n in _columns(lengths):
        model.narrow(n)
        value, wide, pos, lane = code[:n].copy(), span[:n].copy(), at[:n].copy(), row[:n]
        for step in range(begin, end):
            model.predict()
            second, first = model.second, model.first
            part = wide >> _U15
            edge2 = part * second.astype(np.uint64)
            edge1 = edge2 + part * first.astype(np.uint64)
            is_second = value < edge2
            is_first = (value < edge1) & ~is_second
            escaped = ~(is_second | is_first)
            wide = part * np.where(is_second, second, np.where(is_first, first, _ONE - second - first)).astype(np.uint64)
            value = value - np.where(is_second, 0, np.where(is_first, edge2, edge1))
            part = np.maximum(wide >> _U12, 1)
            target = np.minimum(value // part, _CLASS_ONE - 1).astype(np.int32)
            size = (model.classes[1:-1] <= target).sum(axis=0)
            cut = size * n + lane
            bottom = model.classes.ravel()[cut]
            share = (model.classes.ravel()[cut + n] - bottom).astype(np.uint64)
            bits = np.maximum(size - 1, 0)
            inside = np.maximum((part * share) >> bits.astype(np.uint64), 1)
            rest = value - part * bottom.astype(np.uint64)
            offset = rest // inside
            literal = (offset.astype(np.int64) + ((size > 0) << bits)) & 0xFFFF
            x = np.where(is_second, model.ids[0], np.where(is_first, model.ids[1], literal))
            value = np.where(escaped, rest - offset * inside, value)
            wide = np.where(escaped, inside, wide)
            model.learn(x, _SIZE_OF[x])
            out[step, :n] = x
            small = wide < _LOW
            following = words[lane, np.minimum(pos, room - 1)]
            shift = small * _U32
            value, wide = (value << shift) | (following * small), wide << shift
            pos = pos + small
        code[:n], span[:n], at[:n] = value, wide, pos
    return out.T


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks (header and coded words) of the ids, ``BLOCK_IDS`` each but for the last."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << 16:
        raise ValueError("ids must lie between 0 and 65535")
    blocks = [ids[i: i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    return _encode_many(blocks)


def _encode_many(blocks: list[np.ndarray]) -> list[bytes]:
    coded: list[bytes] = [b""] * len(blocks)
    order = np.argsort([-len(b) for b in blocks], kind="stable")
    for begin in range(0, len(blocks), LANES):
        chosen = order[begin: begin + LANES]
        lengths = np.array([len(blocks[i]) for i in chosen])
        table = np.zeros((len(chosen), int(lengths.max())), np.int64)
        for row, i in enumerate(chosen):
            table[row, : lengths[row]] = blocks[i]
        for i, words in zip(chosen, _encode_lanes(table, lengths)):
            crc = zlib.crc32(blocks[i].astype("<u4").tobytes())
            coded[i] = _HEADER.pack(len(blocks[i]), len(words) // 4, crc) + words
    return coded


def decode_blocks(coded: list[bytes]) -> list[np.ndarray]:
    """The ids of each byte string of blocks; raises ValueError where a checksum differs."""
    found, owner, crcs = [], [], []
    for k, data in enumerate(coded):
        at = 0
        while at < len(data):
            n, words, crc = _HEADER.unpack_from(data, at)
            at += _HEADER.size
            found.append((n, np.frombuffer(data, "<u4", words, at)))
            owner.append(k)
            crcs.append(crc)
            at += 4 * words
    ids: list[np.ndarray] = [np.empty(0, np.uint32)] * len(found)
    order = np.argsort([-n for n, _ in found], kind="stable")
    for begin in range(0, len(found), LANES):
        chosen = order[begin: begin + LANES]
        lengths = np.array([found[i][0] for i in chosen])
        rows = _decode_lanes([found[i][1] for i in chosen], lengths)
        for row, i in enumerate(chosen):
            ids[i] = rows[row, : lengths[row]].astype("<u4")
            if zlib.crc32(ids[i].tobytes()) != crcs[i]:
                raise ValueError("a block of token ids is damaged: its checksum differs")
    ends = np.searchsorted(owner, np.arange(len(coded) + 1))
    return [np.concatenate(ids[a:b]) if b > a else np.empty(0, np.uint32) for a, b in zip(ends, ends[1:])]


_FILE_SCHEMA = ("part int, part_start long, n_ids long, doc_ids array<bigint>, lengths array<bigint>, blocks binary")


def _file_rows(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, start = TaskContext.get().partitionId(), 0
    for batch in text_slices(batches, TEXT_AT_ONCE):
        ids, lengths = library_encoder(path)(batch["text"], end_id)
        if not len(lengths):
            continue
        doc_ids = batch["doc_id"].to_pylist()
        ends = np.cumsum(lengths)
        cuts = [0]
        while cuts[-1] < len(lengths):  # whole documents, until a segment is full
            begun = ends[cuts[-1]] - lengths[cuts[-1]]
            cuts.append(max(cuts[-1] + 1, int(np.searchsorted(ends, begun + SEGMENT_IDS, "right"))))
        spans = [(a, b, int(ends[a] - lengths[a]), int(ends[b - 1])) for a, b in zip(cuts, cuts[1:])]
        blocks = [[ids[i: min(i + BLOCK_IDS, to)] for i in range(begin, to, BLOCK_IDS)] for _, _, begin, to in spans]
        coded = iter(_encode_many([b for segment in blocks for b in segment]))
        rows = []
        for (a, b, begin, to), segment in zip(spans, blocks):
            rows.append({"part": part, "part_start": start + begin, "n_ids": to - begin, "doc_ids": doc_ids[a:b],
                         "lengths": lengths[a:b].tolist(), "blocks": b"".join(next(coded) for _ in segment)})
        start += int(ends[-1])
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("blocks", pa.binary())]))


def write_token_files(docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of all texts, ``end_id`` after each, in ascending doc_id order.

    Null texts count as empty. Rows that share a doc_id stand side by side; rows
    without one come first. The files are Parquet; their ``blocks`` hold the coded
    ids of whole documents, ``part`` and ``part_start`` their place in the order.
    """
    tie = F.xxhash64("text")
    ordered = (docs.select("doc_id", "text").repartitionByRange(F.col("doc_id"), tie)
               .sortWithinPartitions("doc_id", tie))
    ordered.mapInArrow(lambda batches: _file_rows(batches, tokenizer_path, end_id), _FILE_SCHEMA).write.parquet(out_dir)


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decoded = decode_blocks(batch["blocks"].to_pylist())
        for row, ids in zip(batch.select(["part", "part_start", "doc_ids", "lengths"]).to_pylist(), decoded):
            ends = np.cumsum(np.array(row["lengths"], np.int64))
            pieces = np.split(ids, ends[:-1])
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * len(ends), pa.int32()),
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(row["part_start"] + ends - row["lengths"], pa.int64()),
                pa.array(row["lengths"], pa.int64()),
                pa.array([zlib.crc32(p.tobytes()) for p in pieces], pa.int64()),
                pa.array([p.astype(np.int32) for p in pieces], pa.list_(pa.int32())),
            ], names=["part", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids before it in the whole order), n_tokens, ids_crc32, ids."""
    files = spark.read.parquet(out_dir)
    # one row per written task, so a single ordered pass over them is small
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    docs = files.select("part", "part_start", "doc_ids", "lengths", "blocks").mapInArrow(
        _read_rows, "part int, doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")
    return docs.join(before, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the tokens of ``documents`` to files, read them back and describe each document's ids."""
    out_dir = fresh_dir(spark, "token_files")
    write_token_files(read_documents(spark, base_dir), out_dir, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, out_dir).drop("ids")
