"""Corpus jobs against plain Python versions, on small made-up rows."""

from __future__ import annotations

import base64
import collections
import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from monthwise.llm import (
    byte_pairs,
    content_sort,
    id_blocks,
    identifiers,
    language,
    near_copies,
    packing,
    preference,
    repeated_passages,
    target_ratio,
    tokens,
)
from monthwise.llm.components import connected_components
from monthwise.session import fresh_dir

BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def made_up_texts() -> list[str | None]:
    """Invented words, with copies, edited copies, repeats and odd texts."""
    draw = np.random.default_rng(1)
    vocabulary = ["".join(draw.choice(list("abcdeéß"), 5)) for _ in range(400)]
    texts: list[str | None] = [" ".join(draw.choice(vocabulary, n)) for n in draw.integers(1, 300, 40)]
    texts += [t.replace(" ", "\n", 3) + " " for t in texts[:6]]
    texts += [re.sub(r"\S+$", "changed", t) for t in texts[6:16]]
    texts += [texts[20] + " " + texts[21], " ".join(["again and"] * 60), " ".join(draw.choice(vocabulary, 9000))]
    # invented contact data
    texts += ["Write to an.a@b-c.example or a@b.c_d@e.f 😀 x@y.zz", "Card 4111 1111 1111 1111, +1 (017) 555-7713, 10.0.300.1 10.0.0.1"]
    return texts + [None, "", " \t\n", "a", "a", "A  b c", "###*** !! 12 don't", "1 2 3 " * 2000]


@pytest.fixture(scope="module")
def texts():
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, node string").repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def same(df, expected) -> None:
    assert rows(df) == sorted(expected, key=str)


@pytest.mark.parametrize("ids", [[], [65535], [0] * 9000, list(range(0, 65536, 7)), [5, 6, 7, 900] * 3000])
def test_id_blocks_round_trip(ids):
    coded = id_blocks.encode_blocks(np.array(ids, np.int64))
    assert id_blocks.decode_blocks([b"".join(coded)])[0].tolist() == ids


def test_damaged_block_is_refused():
    coded = bytearray(b"".join(id_blocks.encode_blocks(np.arange(500))))
    coded[40] ^= 1
    with pytest.raises(ValueError):
        id_blocks.decode_blocks([bytes(coded)])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(texts, name):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_file(name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    ids, lengths = tokens.library_encoder(path)(pa.array([t for _, t in texts]), 2)
    for (_, text), part in zip(texts, np.split(ids, np.cumsum(lengths)[:-1])):
        assert part.tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 2]


def test_token_files(spark, docs, none, texts):
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    id_blocks.write_token_files(docs, out := fresh_dir(spark, "test_tokens"), path, 2)
    start = 0
    for row, (i, text) in zip(id_blocks.read_token_files(spark, out).orderBy("start").collect(), texts, strict=True):
        ids = tokens.library_encoder(path)(pa.array([text], pa.string()), 2)[0]
        assert (row.doc_id, row.start, row.ids, row.ids_crc32) == (i, start, ids.tolist(), zlib.crc32(ids.astype("<u4").tobytes()))
        start += len(ids)
    id_blocks.write_token_files(none, out := fresh_dir(spark, "test_tokens"), path, 2)
    assert id_blocks.read_token_files(spark, out).count() == 0


def test_packing(spark, docs, none):
    pieces = packing.token_pieces(docs, tokens.tokenizer_file("word_bpe_49k.json"), 1, capacity=512)
    packed = packing.pack(packing.lineage_cut(spark, pieces, "test_pieces"), 512).toPandas()
    assert packed.groupby("doc_id").length.sum().to_dict() == {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg({"length": "sum"}).toDF("doc_id", "n").collect()}
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (packed.offset == ends - packed.length).all() and ends.max() <= 512
    room: list[int] = []  # best-fit decreasing, one document at a time
    for length in sorted(packed.length, reverse=True):
        left = min((r for r in room if r >= length), default=None)
        if left is not None:
            room.remove(left)
        room.append((512 if left is None else left) - length)
    assert packed.sequence_id.nunique() <= len(room)
    assert packing.pack(packing.lineage_cut(spark, packing.token_pieces(
        none, tokens.tokenizer_file("word_bpe_49k.json"), 1), "test_pieces")).count() == 0


def test_plan_beats_best_fit():
    # best fit needs three sequences for lengths 6, 4, 4, 3, 3 of ten; two are enough
    counts = np.bincount([6, 4, 4, 3, 3], minlength=11)
    assert sum(times for _, times in packing.plan_sequences(counts, 10)) == 2


@pytest.mark.parametrize("copies", [1, 2, 1000])
def test_plan_looks_past_a_full_first_sequence(copies):
    # 2146 + 975 + 975 fills a sequence but takes the 975s that 1560 + 1561 need
    counts = copies * np.bincount([2146, 1755, 195, 1560, 1560, 1561, 1561, 975, 975], minlength=4097)
    assert sum(times for _, times in packing.plan_sequences(counts)) == 3 * copies


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (form, fits) in enumerate(tests) for m in re.finditer(form, text) if fits(m))


def test_identifiers(docs, none, texts):
    found = {r.doc_id: [tuple(s) for s in r.base] for r in identifiers.find_identifiers(docs).collect()}
    assert found == {i: fixed_forms(t or "") for i, t in texts}
    masked = {r.doc_id: r.text for r in identifiers.mask_identifiers(docs).collect()}
    assert any("[CARD], [PHONE], 10.0.300.1 [IP]" in (t or "") for t in masked.values())
    assert all(masked[i] == t for i, t in texts if not found[i])
    assert identifiers.mask_identifiers(none).count() == 0


def test_contexts_bring_unseen_identifiers(spark):
    # made-up card numbers; the last one fails the check digit
    cards = [s for s in (f"400000000{n:07d}" for n in range(1000)) if luhn(s)][:60]
    table = [(i, f"charge visa {c} now") for i, c in enumerate(cards)] + [(99, "charge visa 4000000009999999 now")]
    found = identifiers.find_identifiers(spark.createDataFrame(table, "doc_id long, text string"))
    assert [tuple(s) for s in found.where("doc_id = 99").first().spans] == [(12, 2, 28)]


def test_every_kind_of_identifier_brings_others(spark):
    # made-up addresses and numbers; those from 90 on have no fixed form
    table = [(i, t) for i in range(20) for t in (
        f"mail to ann{'abcdefghijklmnopqrst'[i]}@mail.example please", f"ping host 10.0.0.{i} today", f"call me +1 (743) 555-38{i + 10} soon")]
    table += [(90, "mail to root@localhost please"), (91, "ping host 10.0.0.256 today"), (92, "call me (743) 555-9999 soon"),
              (93, "her number: 555-3824"), (94, "ask (743) 555-3824."), (95, "room 555 or 10.0.0")]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in identifiers.find_identifiers(docs).where("doc_id >= 90").collect()}
    assert found == {90: [(8, 0, 22)], 91: [(10, 1, 20)], 92: [(8, 3, 22)], 93: [(12, 3, 20)], 94: [(4, 3, 18)], 95: []}
    masked = {r.doc_id: r.text for r in identifiers.mask_identifiers(docs).where("doc_id >= 90").collect()}
    assert masked[93] == "her number: [PHONE]" and masked[94] == "ask [PHONE]."


def test_quality_rules(docs, none, texts):
    expected = []
    for i, text in texts:
        words = re.findall(WORD, text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                         len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 2 * len(repeated) > len(words)))
    judged = target_ratio.judge_texts(docs, docs.where("doc_id < 30"))
    same(judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), expected)
    assert judged.where("base_failed AND kept").count() == 0
    assert target_ratio.judge_texts(none, none).count() == 0


def test_exact_copies(spark, docs, none, texts):
    groups = collections.defaultdict(list)
    for i, text in texts:
        groups[re.sub(BLANK, "", text or "")].append((-len(text or ""), i))
    same(content_sort.group_copies(docs), [
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g])
    kept = content_sort.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())
    assert content_sort.group_copies(none).count() == 0


def test_near_copies(docs, none, texts):
    def shingles(text):
        words = re.findall(WORD, (text or "").lower())
        return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset([tuple(words)] if words else [])

    sets = {i: shingles(t) for i, t in texts}
    part = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = {k: low if p == high else p for k, p in part.items()}
    same(near_copies.near_copies(docs, words=2), [(i, len(sets[i]), part[i], part[i] == i) for i in sets])
    assert near_copies.near_copies(none).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    found = dict(rows(connected_components(spark.createDataFrame(edges, "a long, b long"))))
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_byte_pairs(docs, none, texts):
    import tiktoken

    path = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: (r.ids, bytes(r.decoded).decode()) for r in byte_pairs.encode_texts(docs, path).collect()}
    assert found == {i: (encoding.encode_ordinary(t or ""), t or "") for i, t in texts}
    assert byte_pairs.encode_texts(none, path).count() == 0


def test_suffix_order():
    draw = np.random.default_rng(2)
    for size in (1, 50, 700):
        data = np.tile(draw.integers(0, 3, size).astype(np.uint8) * 80, 3)
        order = repeated_passages.suffix_order(data)
        heads = [(data.tobytes() + bytes(100))[i: i + 100] for i in order]
        assert sorted(order) == list(range(len(data))) and heads == sorted(heads)


def test_repeated_passages(docs, none, texts):
    seen, expected = set(), []
    for i, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            if data[at: at + 100] in seen:
                gone[at: at + 100] = True
            seen.add(data[at: at + 100])
        kept = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()
        expected.append((i, kept, len(data), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum())))
    for table in (docs, docs.union(docs).distinct()):
        found = repeated_passages.remove_repeats(table).select("doc_id", "_kept.*")
        same(found, [tuple(bytearray(x) if isinstance(x, bytes) else x for x in row) for row in expected])
    assert repeated_passages.remove_repeats(none).count() == 0


def test_models_on_held_out_documents(spark, sf_small):
    labels = corpus_pipeline.read_labels(spark, sf_small)
    scored = preference.document_quality_scores(spark, sf_small).join(labels, "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count()
    known = corpus_pipeline.read_documents(spark, sf_small).select("doc_id", "lang")
    named = language.document_languages(spark, sf_small).join(known, "doc_id").where("held_out AND lang IS NOT NULL")
    assert named.where("lang = lang_pred").count() >= 0.95 * named.count()


def test_quality_model_learns_from_every_labelled_document(spark):
    # made-up texts: good ones are "aaaa", bad ones "zzzz"; a single document has other letters
    def weights(odd: int) -> np.ndarray:
        rows = [(i, "qxqx" if i == odd else "aaaa" if i % 9 else "zzzz", i % 9 > 0) for i in range(900)]
        chosen = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
        return preference.mean_weights(chosen, 800, 100, group_documents=100)

    pair = (ord("q") * 263 + ord("x") * 71) % preference.PAIR_BUCKETS
    assert weights(-1)[pair] == 0
    assert all(weights(odd)[pair] != 0 for odd in (0, 450, 899))


def test_models_without_training_rows(spark, docs, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = preference.train_on_labels(none, labels)
    assert docs.where(preference.quality_score(model) >= 0.5).count() == docs.count()
    assert {r.lang_pred for r in language.identify(docs, language.train_languages(none)).collect()} == {"und"}


def test_pipeline_keeps_columns(spark, sf_tiny):
    docs = corpus_pipeline.read_documents(spark, sf_tiny)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_tiny)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf_tiny).count() > 0
