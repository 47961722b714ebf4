"""Removal of byte strings that occurred before, by suffix sorting.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts
earlier: in a document of smaller doc_id, or earlier in the same one.

* Every such string contains an anchor, the position whose ``GRAM`` bytes hash
  lowest in it. Equal strings have equal anchors, so just the strings around
  anchors whose bytes occur at least twice need a closer look.
* Their surroundings meet by anchor. A two-stage suffix sort orders them: only
  suffixes that don't start with a falling pair of bytes are sorted directly; one
  scan of the buckets then puts every other suffix before the one it precedes.
* Neighbours in suffix order with a common prefix of ``LENGTH`` bytes are
  repeats; the earliest of them stays.

Documents equal to an earlier one are recognised by their digest and go whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.documents import lineage_cut, read_documents, text_slices

LENGTH = 100
GRAM = 24
#: Bytes of text searched for anchors at once, and of surroundings sorted at once.
_AT_ONCE, _SORTED_AT_ONCE = 1 << 20, 2 << 20
#: Ids of exact copies up to this number are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

_POSITION = np.uint64((1 << 26) - 1)
_FACTOR = 0x9E3779B97F4A7C15


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hash of the ``GRAM`` bytes from each position, built from halves."""
    one, size, factor = data.astype(np.uint64) + np.uint64(1), 1, _FACTOR
    known = {1: (one, factor)}
    while size * 2 <= GRAM:
        value, factor = known[size]
        known[size * 2] = (value[:-size] * np.uint64(factor) + value[size:], factor * factor % (1 << 64))
        size *= 2
    total, at = None, 0
    for size in sorted(known, reverse=True):
        if GRAM - at >= size:
            value, factor = known[size]
            part = value[at: at + len(data) - GRAM + 1]
            total = part if total is None else total * np.uint64(factor) + part
            at += size
    total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def find_anchors(data: np.ndarray, owner_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of texts laid end to end: hash, first and last start of the strings that have it.

    ``owner_end`` gives for each byte where its text ends.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none
    hashes = _gram_hashes(data)
    least = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the leftmost
    span, window = 1, LENGTH - GRAM + 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if window > span:
        least = np.minimum(least[: span - window], least[window - span:])
    anchor = (least & _POSITION).astype(np.int64)
    start = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= owner_end[: len(anchor)])
    if not len(start):
        return none, none, none
    anchor = anchor[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return hashes[anchor[first]].view(np.int64), start[first], start[last]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, doc_id, first, last) with places in bytes from the start of each text."""
    for batch in text_slices(batches, _AT_ONCE):
        texts = [t.encode() for t in batch["text"].to_pylist()]
        lengths = np.array([len(t) for t in texts])
        ends = np.cumsum(lengths)
        key, first, last = find_anchors(np.frombuffer(b"".join(texts), np.uint8), np.repeat(ends, lengths))
        owner = np.searchsorted(ends, first, "right")
        base = (ends - lengths)[owner]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), batch["doc_id"].take(pa.array(owner)), pa.array((first - base).astype(np.int32)),
             pa.array((last - base).astype(np.int32))], names=["key", "doc_id", "first", "last"])


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key occurs more than once."""
    held: pa.RecordBatch | None = None  # the last row, until its successor is known
    matched = False
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
        key = table["key"].to_numpy()
        equal = key[1:] == key[:-1]
        shared = np.append(equal, False)
        shared[1:] |= equal
        shared[0] |= matched and held is not None
        matched = bool(shared[-1])
        held = table.slice(len(table) - 1).to_batches()[0]
        yield from table.slice(0, len(table) - 1).filter(pa.array(shared[:-1])).to_batches()
    if held is not None and matched:
        yield held


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of their next ``LENGTH`` bytes, as if zeros followed the end."""
    n = len(data)
    data = np.append(data, np.uint8(0))  # so the last byte, too, has a successor
    padded = np.concatenate([data, np.zeros(LENGTH + 8, np.uint8)])
    words = padded.astype(np.uint64)
    for size in (1, 2, 4):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    falling = data > padded[1: n + 2]
    direct = np.flatnonzero(~falling)
    keys = [words[direct + at] for at in range(0, LENGTH, 8)]
    if LENGTH % 8:
        keys[-1] = keys[-1] >> np.uint64(64 - 8 * (LENGTH % 8))
    direct = direct[np.lexsort(keys[::-1])]
    edges = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket = np.concatenate([*induced[byte], direct[edges[byte]: edges[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        count = np.bincount(first, minlength=256)
        for larger, part in zip(np.flatnonzero(count), np.split(before, np.cumsum(count[count > 0])[:-1])):
            induced[larger].append(part)
    found = np.concatenate(order)
    return found[found < n]


def repeated_starts(data: np.ndarray, valid: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Which of the ``valid`` starts begin a string that an older valid start begins too."""
    order = suffix_order(data)
    order = order[valid[order]]
    same = np.ones(max(len(order) - 1, 0), bool)  # whether neighbours share LENGTH bytes
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    words = padded.astype(np.uint64)
    for size in (1, 2):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    for at in range(0, LENGTH, 4):
        open_ = np.flatnonzero(same)
        same[open_] = words[order[open_] + at] == words[order[open_ + 1] + at]
    group = np.cumsum(np.append(True, ~same)) - 1 if len(order) else order
    oldest = np.full(len(order), np.iinfo(np.int64).max)
    np.minimum.at(oldest, group, age[order])
    repeated = np.zeros(len(data), bool)
    repeated[order] = age[order] > oldest[group]
    return repeated


def _sorted_repeats(rows: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Ranges (doc_id, first, last start) of repeats among surroundings, sorted by key, doc_id and place."""
    found, kept = [], []
    seen: dict[tuple[int, bytes], tuple[int, int]] = {}
    by_key: dict[int, int] = {}
    for row in rows:
        key, doc_id, first, context = row
        place = seen.setdefault((key, context), (doc_id, first))
        if place != (doc_id, first):
            found.append((doc_id, first, first + len(context) - LENGTH))
        elif not kept or kept[-1] != row:  # else a repeated row of one document
            by_key[key] = by_key.get(key, 0) + 1
            kept.append(row)
    kept = [row for row in kept if by_key[row[0]] > 1]
    if not kept:
        return found
    lengths = np.array([len(row[3]) for row in kept])
    ends = np.cumsum(lengths)
    begin = ends - lengths
    age = np.empty(len(kept), np.int64)
    age[sorted(range(len(kept)), key=lambda i: kept[i][1:3])] = np.arange(len(kept))
    place = np.arange(ends[-1]) - np.repeat(begin, lengths)
    repeated = repeated_starts(np.frombuffer(b"".join(row[3] for row in kept), np.uint8),
                               place <= np.repeat(lengths - LENGTH, lengths), np.repeat(age << 10, lengths) + place)
    at = np.flatnonzero(repeated)
    if len(at):
        owner = np.searchsorted(ends, at, "right")
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        for i, a, b in zip(owner[first].tolist(), at[first].tolist(), at[last].tolist()):
            found.append((kept[i][1], kept[i][2] + a - int(begin[i]), kept[i][2] + b - int(begin[i])))
    return found


def _repeat_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        found = np.array(_sorted_repeats(rows), np.int64).reshape(-1, 3)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1].astype(np.int32)),
                                           pa.array((found[:, 2] + LENGTH).astype(np.int32))], names=["doc_id", "begin", "end"])

    rows: list[tuple[int, int, int, bytes]] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("key", "doc_id", "first", "context"))):
            if size > _SORTED_AT_ONCE and row[0] != rows[-1][0]:
                yield out(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield out(rows)


def _identified(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, begin, end) covered by strings that start earlier; they may overlap."""
    spark = docs.sparkSession
    texts = _identified(docs).where(f"octet_length(text) >= {LENGTH}")
    digests = lineage_cut(spark, texts.select("doc_id", F.octet_length("text").alias("end"), F.unhex(
        F.sha2("text", 256)).alias("digest")), "text_digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = lineage_cut(spark, digests.join(first, "digest").where("doc_id > first").select("doc_id", "end"), "text_copies")
    later = copies.select("doc_id")
    if later.count() <= BROADCAST_IDS:
        later = F.broadcast(later)
    single = texts.join(later, "doc_id", "left_anti")

    anchors = single.mapInArrow(_anchor_rows, "key long, doc_id long, first int, last int")
    shared = anchors.repartition("key").sortWithinPartitions("key").mapInArrow(
        _shared_anchors, "key long, doc_id long, first int, last int")
    by_text = lineage_cut(spark, shared.groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "first", "last")).alias("anchors")), "shared_anchors")
    around = (single.join(by_text, "doc_id").withColumn("_bytes", F.col("text").cast("binary"))
              .select("doc_id", "_bytes", F.explode("anchors").alias("a"))
              .select("a.key", "doc_id", "a.first", F.substring(
                  "_bytes", F.col("a.first") + 1, F.col("a.last") - F.col("a.first") + LENGTH).alias("context")))
    ranges = around.repartition("key").sortWithinPartitions("key", "doc_id", "first").mapInArrow(
        _repeat_rows, "doc_id long, begin int, end int")
    # stored between the steps, so that the shuffle files of each can go before the next
    ranges = lineage_cut(spark, ranges, "repeated_ranges")
    return ranges.unionByName(copies.select("doc_id", F.lit(0).alias("begin"), "end"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add _kept, a struct of the remaining bytes and what was removed, to doc_id and text.

    Null texts count as empty; texts under ``LENGTH`` bytes stay whole. Rows that
    share a doc_id are treated alike, and rows without one stay whole.
    """
    ranges = (repeated_ranges(docs).groupBy("doc_id")
              .agg(F.collect_list("begin").alias("_begins"), F.sort_array(F.collect_list("end")).alias("_ends")))

    @F.arrow_udf("struct<data: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for text, begin, end in zip(texts.to_pylist(), begins, ends):
            data = (text or "").encode()
            if not begin.is_valid:
                rows.append((data, len(data), 0, 0))
                continue
            begin, end = np.sort(begin.values.to_numpy()), np.sort(end.values.to_numpy())
            # a removed run ends where as many ranges have ended as begun, and the next begins later
            last = np.append(begin[1:] > end[:-1], True)
            stop = end[last].tolist()
            start = begin[np.append(0, np.flatnonzero(last)[:-1] + 1)].tolist()
            kept = b"".join(data[a:b] for a, b in zip([0, *stop], [*start, len(data)]))
            rows.append((kept, len(data), len(data) - len(kept), len(start)))
        columns = list(zip(*rows)) or [[]] * 4
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
            ["data", "n_bytes", "n_removed", "n_spans"])

    nameless = docs.where("doc_id IS NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(None).cast("array<int>").alias("_begins"),
        F.lit(None).cast("array<int>").alias("_ends"))
    return (_identified(docs).join(ranges, "doc_id", "left").unionByName(nameless)
            .select("doc_id", "text", cut("text", "_begins", "_ends").alias("_kept")))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of all ``documents`` without the strings that occurred before."""
    return remove_repeats(read_documents(spark, base_dir)).select(
        "doc_id", "_kept.n_bytes", "_kept.n_removed", "_kept.n_spans", F.sha2("_kept.data", 256).alias("kept_sha256"))
