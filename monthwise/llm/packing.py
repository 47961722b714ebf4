"""Packing documents into training sequences of a fixed number of tokens.

Which documents share a sequence depends on their lengths alone, and there are
at most as many lengths as a sequence has tokens. So the plan is made from the
number of documents of each length, by bin completion: take the longest document
left, list the fillings of the room beside it that no other filling dominates,
try the fullest first, and give up a branch once its waste rules out a better
plan than the best known. The plan then says, for each length, which of its
documents (counted through all tasks) go to which sequence and place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.llm.documents import lineage_cut, read_documents, text_slices
from monthwise.llm.tokens import TEXT_AT_ONCE, library_encoder, tokenizer_file

CAPACITY = 4096
#: Branches that the search may open before it returns the best plan found.
SEARCH_NODES = 200
#: Fillings tried for each longest document.
BRANCHES = 3

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY,
                 with_ids: bool = True) -> DataFrame:
    """Token ids of each text and ``end_id``, cut into pieces where longer than ``capacity``.

    Null texts count as empty: they give one piece of one id.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # where ids are sent out as well, shorter slices keep the worker's memory down
        for batch in text_slices(batches, TEXT_AT_ONCE // 4 if with_ids else TEXT_AT_ONCE):
            ids, lengths = library_encoder(tokenizer_path)(batch["text"], end_id)
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * capacity
            size = np.minimum(lengths[doc] - start, capacity)
            data, ends = ids.astype("<u4").tobytes(), np.cumsum(size)
            crc = [zlib.crc32(data[4 * (e - n): 4 * e]) for e, n in zip(ends.tolist(), size.tolist())]
            columns = [batch["doc_id"].take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(start),
                       pa.array(size), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = _PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


class _Lengths:
    """Numbers of documents by length, with the lengths present also as the bits of two integers.

    Finding the longest length that fits, or two that fill a room exactly, is then one
    operation on a few hundred bytes. Bit n of ``present`` stands for length n, in
    ``mirrored`` it is bit ``top - n``.
    """

    def __init__(self, counts: list[int], present: int, mirrored: int):
        self.counts, self.present, self.mirrored, self.top = counts, present, mirrored, len(counts) - 1

    @classmethod
    def of(cls, counts: np.ndarray) -> _Lengths:
        lengths = np.flatnonzero(counts).tolist()
        return cls(counts.tolist(), sum(1 << n for n in lengths), sum(1 << (len(counts) - 1 - n) for n in lengths))

    def copy(self) -> _Lengths:
        return _Lengths(self.counts.copy(), self.present, self.mirrored)

    def add(self, length: int, number: int) -> None:
        before = self.counts[length]
        self.counts[length] = before + number
        if (before == 0) != (before + number == 0):
            self.present ^= 1 << length
            self.mirrored ^= 1 << (self.top - length)

    def longest(self, room: int) -> int:
        """The longest length up to ``room``, 0 if there is none."""
        return max((self.present & ((2 << room) - 1)).bit_length() - 1, 0)


def _fullest(left: _Lengths, room: int) -> list[int]:
    """Lengths that fill the room greedily, each the longest that still fits."""
    chosen: list[int] = []
    upto = room
    while longest := left.longest(min(room, upto)):
        number = min(left.counts[longest], room // longest)
        chosen += [longest] * number
        room -= longest * number
        upto = longest - 1
    return chosen


def _fullest_pairs(left: _Lengths, room: int, single: int, most: int) -> list[tuple[int, int]]:
    """Pairs longer than ``single`` together, the longest first, each with the longest second beside its first."""
    pairs: list[tuple[int, int]] = []
    firsts = 0
    for total in range(min(room, 2 * single), single, -1):
        shift = left.top - total
        other = left.mirrored >> shift if shift >= 0 else left.mirrored << -shift
        fits = left.present & other & ~firsts
        while fits:
            first = (fits & -fits).bit_length() - 1
            fits &= fits - 1
            if 2 * first != total or left.counts[first] > 1:
                pairs.append((first, total - first))
                firsts |= 1 << first
                if len(pairs) == most:
                    return pairs
    return pairs


def undominated_fillings(left: _Lengths, room: int, most: int) -> list[list[int]]:
    """Ways to fill ``room``, the fullest first.

    A filling is dominated if its documents fit into the places of another one:
    with the longest single document s that fits, only pairs longer than s remain,
    and beside the first of a pair, only the longest second. So a single document
    that fills the room is the only way; several that fill it are not, as later
    sequences may need them.
    """
    single = left.longest(room)
    if not single:
        return [[]]
    found = {tuple(_fullest(left, room))}
    for pair in _fullest_pairs(left, room, single, most):
        for length in pair:
            left.add(length, -1)
        found.add(tuple(sorted([*pair, *_fullest(left, room - sum(pair))], reverse=True)))
        for length in pair:
            left.add(length, 1)
    return [list(f) for f in sorted(found, key=lambda f: (-sum(f), len(f), f))[:most]]


def best_fit_plan(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Best fit decreasing: each document, the longest first, goes where it leaves the least room.

    Sequences filled alike are handled together. A place that takes a document and still
    has room for its like takes that next, as no other place leaves less.
    """
    places: dict[int, list[tuple[list[int], int]]] = {}  # by the room left
    for length in np.flatnonzero(counts)[::-1].tolist():
        number = int(counts[length])
        while number:
            room = min((r for r in places if r >= length), default=capacity)
            most = room // length
            if room in places:
                filling, times = places[room].pop()
                if not places[room]:
                    del places[room]
            else:
                filling, times = [], -(-number // most)
            full = min(times, number // most)
            rest = number - full * most if full < times else 0
            partly = int(rest > 0)
            for taken, sequences in ((most, full), (rest, partly), (0, times - full - partly)):
                if sequences:
                    places.setdefault(room - taken * length, []).append((filling + [length] * taken, sequences))
            number -= full * most + rest
    return [place for alike in places.values() for place in alike]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY, nodes: int = SEARCH_NODES) -> list[tuple[list[int], int]]:
    """Sequences as (lengths of their documents, how many sequences are filled so).

    ``counts[n]`` is the number of documents of n tokens. The best-fit plan is the one to
    beat; the search returns a plan of its own only if that needs fewer sequences.
    """
    counts = counts.astype(np.int64)
    total = int((counts * np.arange(len(counts))).sum())
    least = -(-total // capacity)
    best = best_fit_plan(counts, capacity)
    best_size = sum(times for _, times in best)
    if best_size == least:
        return best
    stack: list[tuple[_Lengths, list[tuple[list[int], int]], int, int, list[int] | None]] = [
        (_Lengths.of(counts), [], 0, 0, None)]
    opened = 0
    while stack:
        left, plan, size, waste, filling = stack.pop()
        while True:
            if waste > (best_size - 1) * capacity - total:
                break  # even with no further waste this plan is no shorter
            if filling is None:
                longest = left.longest(capacity)
                if not longest:
                    if size < best_size:
                        best, best_size = plan, size
                    break
                left.add(longest, -1)
                ways = undominated_fillings(left, capacity - longest, BRANCHES if opened < nodes else 1)
                left.add(longest, 1)
                for way in reversed(ways[1:]):
                    if opened < nodes:
                        opened += 1
                        stack.append((left.copy(), list(plan), size, waste, [longest, *way]))
                filling = [longest, *ways[0]]
            needed = Counter(filling)
            times = min(left.counts[length] // number for length, number in needed.items())
            for length, number in needed.items():
                left.add(length, -number * times)
            plan.append((filling, times))
            size += times
            waste += times * (capacity - sum(filling))
            filling = None
        if best_size == least:
            break
    return best


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, documents of that length a sequence, offset of the first)."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length in sorted(set(filling), reverse=True):
            number = filling.count(length)
            rows.append((length, used.get(length, 0), sequence, number, offset))
            used[length] = used.get(length, 0) + number * times
            offset += number * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored pieces with a ``length`` from 1 to ``capacity``.

    The rows are counted by length within each input file; so ranks through all
    files need no shuffle of a whole length, however many documents share it.
    """
    by_file = pieces.withColumn("_file", F.input_file_name())
    sizes = by_file.groupBy("length", "_file").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    places = _places(plan_sequences(counts, capacity))
    keys = places[:, 0] * (1 << 48) + places[:, 1]

    before = sizes.select("length", "_file", (F.sum("n").over(
        Window.partitionBy("length").orderBy("_file")) - F.col("n")).alias("_before"))
    order = [c for c in ("doc_id", "piece") if c in pieces.columns]
    within = F.row_number().over(Window.partitionBy("_file", "length").orderBy(*order or ["length"])) - 1
    ranked = (by_file.withColumn("_within", within).join(before, ["length", "_file"])
              .withColumn("_rank", F.col("_within") + F.col("_before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        n, k = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = places[np.searchsorted(keys, n * (1 << 48) + k, "right") - 1]
        k = k - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + k // row[:, 3], "offset": row[:, 4] + k % row[:, 3] * n})

    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` in sequences of at most 4096 tokens: one row per piece with its place."""
    pieces = token_pieces(read_documents(spark, base_dir), tokenizer_file("word_bpe_49k.json"), end_id=1, with_ids=False)
    return pack(lineage_cut(spark, pieces, "token_pieces"))
