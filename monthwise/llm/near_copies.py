"""Near-duplicate texts by b-bit minwise hashing.

A text's shingles are its distinct runs of ``words`` words. ``HASHES`` minima over
the hashed shingles make ``BANDS`` band keys, and of each minimum only the lowest
byte is kept in a packed signature, followed by 32 bits of each band key. Texts that share a band key are candidates;
counting equal bytes, less those equal by chance, estimates how similar they are.
What the estimate can't rule out is confirmed on the full shingle sets.

Texts with equal sets are one node from the start. A text in a large group is first
confirmed with the few most similar ones there, which links nearly all that belong
together. Two texts are compared only in the group of the first band key they share, not
again in each of the others. What may still link different components is ruled out by a bound: texts that
share none of their rare shingles share at most the others. Pairs with common rare
shingles are found by these. So a group of thousands needs few comparisons of full sets
and yet loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.components import connected_components
from monthwise.llm.documents import lineage_cut, read_documents, text_slices

BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
#: The estimate's standard error near 0.8 is 0.04; links are looked for this far below the threshold.
MARGIN = 0.17
#: Members of a group that one task compares; larger groups are cut into pairs of such blocks.
BLOCK = 16_384
#: Most similar texts of each group that are confirmed first.
NEIGHBOURS = 8
#: A shingle is rare if at most this many texts of the groups still open have it.
RARE = 100
#: Bytes of text whose shingles are built at once.
_AT_ONCE = 2 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit shingles of all texts, and how many each text has.

    ASCII letters are lower-cased. A text of fewer words has its whole sequence
    as one shingle; a null text or one without words has none.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    coded = parts.flatten().dictionary_encode()
    tokens = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(t) for t in tokens), np.uint64, len(tokens))
    codes = coded.indices.to_numpy()
    solid = np.fromiter(map(bool, tokens), bool, len(tokens))[codes] if len(codes) else np.zeros(0, bool)
    owner, value = owner[solid], hashes[codes[solid]]
    count = np.bincount(owner, minlength=len(texts))
    position = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    length = np.minimum(count, words)[owner]
    whole = position + length <= count[owner]
    shingle = np.zeros(len(owner), np.uint64)
    for k in range(words):
        following = np.append(value[k:], np.zeros(min(k, len(value)), np.uint64))
        shingle = np.where(k < length, _mix(shingle * _MIX[0] + following), shingle)
    owner, shingle = owner[whole], shingle[whole]
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.bincount(owner[new], minlength=len(texts))


def _signatures(words: int):
    draw = np.random.default_rng(3)
    masks = draw.integers(0, 1 << 63, HASHES, dtype=np.uint64)
    factors = draw.integers(0, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _AT_ONCE):
            shingles, counts = shingle_sets(batch["text"], words)
            some = np.flatnonzero(counts)
            first = (np.cumsum(counts) - counts)[some]
            keys = np.zeros((len(counts), BANDS), np.uint64)
            low = np.zeros((len(counts), HASHES), np.uint8)
            digest = np.zeros((len(counts), 2), np.uint64)
            if len(some):
                digest[some, 0] = np.add.reduceat(_mix(shingles), first)
                digest[some, 1] = np.add.reduceat(_mix(shingles * _MIX[0]), first)
                for k in range(HASHES):
                    least = np.minimum.reduceat((shingles ^ masks[k]) * factors[k], first)
                    band = k // ROWS
                    keys[some, band] = _mix(keys[some, band] * _MIX[0] + least + np.uint64(band))
                    low[some, k] = least & np.uint64(255)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(counts.astype(np.int64)), pa.array(digest[:, 0].view(np.int64)),
                pa.array(digest[:, 1].view(np.int64)), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                pa.array([s.tobytes() for s in np.concatenate([low, keys.astype("<u4").view(np.uint8)], axis=1)], pa.binary())],
                names=["doc_id", "n_shingles", "set1", "set2", "bands", "low"])

    return rows


def _group_pairs(node: np.ndarray, part: np.ndarray, size: np.ndarray, common: np.ndarray, low: np.ndarray,
                 earlier: np.ndarray, sides: np.ndarray, percent: int, most: int | None) -> Iterator[np.ndarray]:
    """Pairs of one group to confirm: each member with its ``most`` most similar ones, or with all.

    ``earlier`` has the members' keys of the bands before the group's own; a pair with one in common is left to that group.
    """
    n, columns = len(node), np.ascontiguousarray(low.T)
    # equal bytes that the least similarity needs, with those equal by chance
    needed = int(np.ceil(HASHES * ((percent / 100 - MARGIN) * 255 + 1) / 256))
    for at in range(0, n, 256):
        mine = np.arange(at, min(at + 256, n))
        equal = np.zeros((len(mine), n), np.int64)
        for column in columns:
            equal += column[mine, None] == column[None]
        equal[np.arange(len(mine)), mine] = -1
        equal[(sides[mine, None] == sides[None]) & (sides[mine, None] >= 0)] = -1
        shared = np.minimum(common[mine, None], common[None])
        chosen = (equal >= needed) & (100 * shared >= percent * (size[mine, None] + size[None] - shared))
        if most and n > most:
            place = (HASHES - equal) * n + np.arange(n)  # no two alike: the most similar first, then the first
            chosen &= place <= np.partition(place, most - 1, axis=1)[:, most - 1: most]
        i, j = np.nonzero(chosen & (part[mine, None] != part[None]))
        i = mine[i]
        met = np.zeros(len(i), bool)
        for band in earlier.T:
            met |= band[i] == band[j]
        a, b = node[i[~met]], node[j[~met]]
        yield np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)


def _candidate_pairs(percent: int, most: int | None):
    """Pairs from rows (key, i, j, side, node, part, size, common, low) sorted by group."""
    def pairs(table: pa.Table) -> np.ndarray:
        columns = {c: table[c].to_numpy() for c in ("key", "i", "j", "side", "node", "part", "size", "common")}
        packed = np.frombuffer(b"".join(table["low"].to_pylist()), np.uint8).reshape(-1, HASHES + 4 * BANDS)
        low, bands = packed[:, :HASHES], np.ascontiguousarray(packed[:, HASHES:]).view("<u4")
        new = np.ones(len(table), bool)
        new[1:] = np.any([columns[c][1:] != columns[c][:-1] for c in ("key", "i", "j")], axis=0)
        starts = np.append(np.flatnonzero(new), len(table)).tolist()
        found = [np.zeros((0, 2), np.int64)]
        for a, b in zip(starts, starts[1:]):
            if b - a > 1:
                own = int(np.argmax(bands[a] == columns["key"][a].astype("<u4")))
                found += _group_pairs(*(columns[c][a:b] for c in ("node", "part", "size", "common")), low[a:b],
                                      bands[a:b, :own], columns["side"][a:b], percent, most)
        return np.unique(np.concatenate(found), axis=0)  # both texts of a pair may have chosen each other

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(table: pa.Table) -> pa.RecordBatch:
            found = pairs(table)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            last = [table[c][-1].as_py() for c in ("key", "i", "j")] if len(table) else None
            if last is None:
                continue
            same = pc.and_(pc.and_(pc.equal(table["key"], last[0]), pc.equal(table["i"], last[1])), pc.equal(table["j"], last[2]))
            cut = len(table) - pc.sum(same).as_py()  # the last group may go on in the next batch
            if cut:
                yield out(table.slice(0, cut))
            held = table.slice(cut)
        if held is not None:
            yield out(held)

    return rows


def _full_sets(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _AT_ONCE):
            shingles, counts = shingle_sets(batch["text"], words)
            ends = np.append(0, np.cumsum(counts))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles.view(np.int64)))],
                names=["node", "shingles"])

    return rows


def _similar_pairs(members: DataFrame, texts: DataFrame, percent: int, most: int | None = None) -> DataFrame:
    """Pairs (a, b) of one group that signatures and the bound can't rule out.

    ``members`` has key, node and n, the size of the group; ``texts`` has node, part, size,
    common and low. Groups of more than a block are dealt out as pairs of blocks.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = (members.join(texts, "node").withColumn("_block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("key", F.least("_block", "_other").alias("i"), F.greatest("_block", "_other").alias("j"),
                    F.when(F.col("_block") == F.col("_other"), -1).otherwise(F.col("_block")).alias("side"),
                    "node", "part", "size", "common", "low"))
    rows = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "node")
    return rows.mapInArrow(_candidate_pairs(percent, most), "a long, b long").distinct()


def _rare_shingles(texts: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """For texts (node, part, size): how many of their shingles are not rare, and pairs that rare ones may link.

    A pair is kept if the rare shingles it shares, with all others, could make it similar
    enough. A rare shingle has at most ``RARE`` texts, so pairs grow with the texts only.
    """
    held = texts.join(sets, "node").select("node", "part", "size", F.explode("shingles").alias("shingle"))
    rare = held.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("part") < F.max("part")).alias("_apart")).where(F.col("n") <= RARE)
    owned = lineage_cut(texts.sparkSession, held.join(rare, "shingle").select("node", "part", "size", "shingle", "_apart"), "rare_shingles")
    common = texts.join(owned.groupBy("node").agg(F.count("*").alias("_rare")), "node", "left").select(
        "node", (F.col("size") - F.coalesce("_rare", F.lit(0))).alias("common"))
    # a shingle that only one component has links nothing new
    side = lambda name: owned.where("_apart").join(common, "node").select(
        "shingle", *[F.col(c).alias(f"{c}_{name}") for c in ("node", "part", "size", "common")])
    shared = F.least("common_a", "common_b") + F.col("n")
    pairs = (side("a").join(side("b"), "shingle").where("node_a < node_b AND part_a <> part_b")
             .groupBy("node_a", "node_b", "size_a", "size_b", "common_a", "common_b").agg(F.count("*").alias("n"))
             .where(100 * shared >= percent * (F.col("size_a") + F.col("size_b") - shared)))
    return common, pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every text under links of at least ``percent`` Jaccard similarity.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable) and
    kept (whether this is that document), one row per input row. Texts without
    words are linked with nothing. Repeated rows of one doc_id are one document.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = lineage_cut(spark, texts.mapInArrow(
        _signatures(words), "doc_id long, n_shingles long, set1 long, set2 long, bands array<bigint>, low binary"), "signatures")
    same_set = (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set1", "set2")
                .agg(F.min("doc_id").alias("node")))
    nodes = lineage_cut(spark, signed.join(same_set, ["set1", "set2"]).where("doc_id = node")
                        .select("node", F.col("n_shingles").alias("size"), "bands", "low").dropDuplicates(["node"]), "set_nodes")
    banded = nodes.select("node", F.explode("bands").alias("key"))
    groups = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = lineage_cut(spark, banded.join(groups, "key"), "band_members")

    own = texts.join(members.select("node").distinct(), F.col("doc_id") == F.col("node"), "left_semi")
    sets = lineage_cut(spark, own.select(F.col("doc_id").alias("node"), "text").mapInArrow(
        _full_sets(words), "node long, shingles array<bigint>").dropDuplicates(["node"]), "shingle_sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        shared = F.size(F.array_intersect("sa", "sb"))
        return lineage_cut(spark, pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
                           .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
                           .where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b"), "confirmed_links")

    alone = nodes.select("node", F.col("node").alias("part"), "size", F.col("size").alias("common"), "low")
    links = confirmed(_similar_pairs(members, alone, percent, NEIGHBOURS))
    component = lineage_cut(spark, connected_components(links), "text_components")
    parts = nodes.select("node", "size").join(component, "node", "left").select(
        "node", F.coalesce("component", "node").alias("part"), "size")

    # only large groups of several components may hold further links
    large = members.where(F.col("n") > NEIGHBOURS + 1)
    apart = large.join(parts, "node").groupBy("key").agg(F.min("part").alias("_low"), F.max("part").alias("_high")).where("_low < _high")
    still_open = lineage_cut(spark, large.join(apart.select("key"), "key", "left_semi"), "open_groups")
    if not still_open.isEmpty():
        part = parts.join(still_open.select("node").distinct(), "node", "left_semi")
        common, by_rare = _rare_shingles(part, sets, percent)
        rest = part.join(common, "node").join(nodes.select("node", "low"), "node")
        more = confirmed(_similar_pairs(still_open, rest, percent).unionByName(by_rare).distinct())
        if not more.isEmpty():  # few, and between components: these are the nodes of a small graph
            ends = [part.select(F.col("node").alias(end), F.col("part").alias(f"part_{end}")) for end in "ab"]
            between = more.join(ends[0], "a").join(ends[1], "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
            merged = lineage_cut(spark, connected_components(between), "merged_components").withColumnRenamed("node", "part")
            parts = parts.join(merged, "part", "left").select("node", F.coalesce("component", "part").alias("part"), "size")
    same_set = same_set.join(parts, "node").select("set1", "set2", "part")
    return (signed.join(same_set, ["set1", "set2"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("part")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, with all its columns, whatever their names."""
    gone = near_copies(docs, words, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicates among all ``documents``, on pairs of words."""
    return near_copies(read_documents(spark, base_dir), words=2, percent=80)
