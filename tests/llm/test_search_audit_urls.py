"""Lexical search, filter audit and URL rules against plain Python versions and SQL, on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of, run_duckdb
from monthwise.llm import filter_audit, lexical_search, url_rules
from monthwise.session import fresh_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def found_terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(texts, queries, k):
    """Every document scored for every query."""
    counts = {i: collections.Counter(found_terms(t)) for i, t in texts}
    counts = {i: c for i, c in counts.items() if c}
    total = sum(map(sum, (c.values() for c in counts.values())))
    df = collections.Counter(term for c in counts.values() for term in c)
    out = []
    for item, query in queries:
        scores = {}
        for i, c in counts.items():
            m = 25 + 75 * sum(c.values()) * len(counts) // total
            scores[i] = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) *
                            (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in found_terms(query) if t in c)
        best = sorted((-s, i) for i, s in scores.items() if s)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    """Invented words, a third of them very frequent, with repeated, empty, null and odd texts."""
    draw = np.random.default_rng(5)
    words = ["W" + "".join(draw.choice(list("abcéß9"), 4)) for _ in range(300)]
    weights = 1 / np.arange(1, 301)
    texts = [" ".join(draw.choice(words, n, p=weights / weights.sum())) for n in draw.integers(1, 60, 700)]
    texts += texts[:30] + [None, "", " ,.;", "one", "ONE one-One", "\x00nul\x7fend", "İstanbul K Å", "x" * 5000]
    return list(enumerate(texts)), words


def test_search_equals_scoring_every_document(spark, corpus, monkeypatch):
    texts, words = corpus
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 6000)  # many shards, so that most are searched with full heaps
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 40)
    queries = [(i, " ".join(words[7 * i: 7 * i + 9] + words[:3] + words[:1])) for i in range(12)]
    queries += [(50, None), (51, "unheard-of"), (52, "one ONE"), (53, "nul end istanbul")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts], "doc_id long, text string, shard int, term int").repartition(2)
    index = lexical_search.build_index(docs)
    asked = spark.createDataFrame([*queries, (None, "one")], "item_id long, text string")
    assert sorted(map(tuple, lexical_search.search(index, asked, k=7).collect())) == ranked(texts, queries, 7)


def test_hopeless_blocks_stay_compressed():
    def postings(docs, impacts):
        data = [lexical_search._packed(np.array([d, i]))[0].tobytes() for d, i in zip(docs, impacts)]
        return lexical_search._Postings(docs, impacts, data)

    common = postings([1, 2, 3, 4, 5], [10, 10, 90, 10, 10])
    rare = postings([1, 3, 5], [50, 20, 100])
    docs, scores = lexical_search._search_shard([(1, common), (1, rare)], 6, 105)
    assert (docs.tolist(), scores.tolist()) == ([3, 5], [110, 110])
    assert set(common.opened) == {2, 4}  # document 1 can't reach 105, documents 2 and 4 lack the rare term


def test_packed_numbers_round_trip():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 2**50])
    assert lexical_search._unpacked(lexical_search._packed(values)[0].tobytes()).tolist() == values.tolist()
    terms, codes, owner = lexical_search.split_terms(pa.array(["a B", None, "", "b-a"]))
    assert [(terms[int(c)].as_py(), int(o)) for c, o in zip(codes, owner)] == [("a", 0), ("b", 0), ("b", 3), ("a", 3)]


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    ask = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(none), ask).isEmpty()
    path = fresh_dir(spark, "index_test")
    lexical_search.build_index(some, path)
    assert lexical_search.search(lexical_search.open_index(spark, path), ask.limit(0)).isEmpty()
    assert lexical_search.search(lexical_search.open_index(spark, path), ask).count() == 1


@pytest.mark.parametrize("job,sql", [
    (lexical_search.benchmark_neighbours, lexical_search.BENCHMARK_NEIGHBOURS_SQL),
    (filter_audit.filter_interactions, filter_audit.FILTER_INTERACTIONS_SQL)], ids=["search", "audit"])
@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = job(spark, base).toPandas()
    assert_same_rows(rows_of(got), rows_of(run_duckdb(sql, base)[list(got.columns)]))


def audited(rows, letters):
    """Every filter applied to every document in every order."""
    out = collections.Counter()
    for part, fails, good, toxic in rows:
        for order in itertools.permutations(letters):
            gone = False
            for step, f in enumerate(order, 1):
                now = f in fails
                for name, value in (("kept", not now and not gone), ("removed", now and not gone), ("redundant", now and gone),
                                    ("unique_fails", fails == {f}), ("good_lost", now and not gone and good),
                                    ("toxic_lost", now and not gone and toxic)):
                    out[part, "".join(order), step, name] += bool(value)
                out[part, f, "shapley"] += now and not gone
                gone |= now
    return out


def test_audit_equals_applying_the_filters(spark):
    draw = np.random.default_rng(2)
    rows = [(str(draw.choice(["", "p"])), set(np.array(list("XYZ"))[draw.random(3) < 0.4]), draw.random() < 0.5, draw.random() < 0.2)
            for _ in range(200)]
    want = audited(rows, "XYZ")
    counted = collections.Counter((p, sum(1 << "XYZ".index(f) for f in fails), bool(g), bool(t)) for p, fails, g, t in rows)
    masks = spark.createDataFrame([(*key, n) for key, n in counted.items()], "part string, mask int, good boolean, toxic boolean, n long")
    got = filter_audit.step_counts(masks, "XYZ").collect()
    assert len(got) == 2 * 6 * 3
    for row in got:
        assert [row[c] for c in filter_audit.OUTCOMES] == [
            want[row.part, row.filter_order, row.step, c] for c in filter_audit.OUTCOMES]
        assert row.shapley == want[row.part, row.filter_order[row.step - 1], "shapley"]


def test_large_counts_stay_in_their_fields(spark):
    huge = (1 << 55) + 3
    masks = spark.createDataFrame([("p", m, True, True, huge) for m in range(4)], "part string, mask int, good boolean, toxic boolean, n long")
    first = filter_audit.step_counts(masks, "AB").where("filter_order = 'AB'").orderBy("step").collect()
    assert [tuple(r)[3:9] for r in first] == [(2 * huge, 2 * huge, 0, huge, 2 * huge, 2 * huge), (huge, huge, huge, huge, huge, huge)]


def test_masks_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(3, "a", "x", 0), (1, "a", None, 0), (2, None, "x", 0), (4, "", "x", 0), (None, "", "x", 0), (5, "b", "x", 0), (5, "b", "x", 0)],
        "doc_id long, text string, lang string, good int")
    labels = spark.createDataFrame([(3, 1, None), (3, None, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.failure_masks(docs, labels, [F.col("text") == "a"])
    assert sorted(map(tuple, got.collect())) == [
        ("", 1, False, False, 1), ("x", 0, False, False, 2), ("x", 2, False, False, 3), ("x", 3, True, True, 1)]
    empty = filter_audit.failure_masks(docs.limit(0), labels, [F.col("text") == "a"])
    assert filter_audit.step_counts(empty, "AE").isEmpty()


PLAIN_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judged(url):
    rest = re.split("[?#]", (url or "").partition("://")[2])[0] if "://" in (url or "") else ""
    host, slash, path = rest.partition("/")
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    fits = [r for r in PLAIN_RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    best = max(fits, key=len, default=None)
    return host, path, best, PLAIN_RULES.get(best)


def test_urls_by_listed_and_mined_rules(spark):
    # made-up addresses; a word that only blocked ones hold must block the undecided ones that hold it
    urls = [f"http://a{i}.example.com/de/pills-{i}" for i in range(40)] + [f"https://b{i}.example.org/x/{i}" for i in range(40)]
    urls += ["http://shop.net/pills/1", "http://shop.net/PILLS?x=1", "http://shop.net/tea/1", None, "", "no scheme.org/", "http://",
             "HTTP://Example.ORG", "http://example.org?x://y", "http://example.org/es/a#b", "http://example.org/en/15", "http://xorg/",
             "http://a.Com/fr/", "ftp://x.net/fr\n/", "http://org/", "a://b://c.org/d", "http://shop.net/pills/1"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, token string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, support=0.05).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = judged(url)
        mined = "block" if "pills" in path.lower() else "allow"
        assert got[i] == (host, path, rule, verdict or mined), url


def test_mined_rules_equal_counting_all_combinations(spark):
    draw = np.random.default_rng(8)
    rows = [(sorted(np.array(list("abcde"))[draw.random(5) < 0.5].tolist()), bool(draw.random() < 0.5)) for _ in range(300)]
    rows = [(t, b or {"a", "b"} <= set(t)) for t, b in rows]
    want = set()
    for size in range(1, 6):
        for some in map(set, itertools.combinations("abcde", size)):
            labels = [b for t, b in rows if some <= set(t)]
            if sum(labels) >= 0.02 * len(rows) and sum(labels) >= 0.8 * len(labels) and not any(set(w) < some for w in want):
                want.add(tuple(sorted(some)))
    examples = spark.createDataFrame(rows, "tokens array<string>, blocked boolean")
    got = url_rules.mine_block_rules(examples, support=0.02, confidence=0.8).collect()
    assert {tuple(r.antecedent) for r in got} == want and ("a", "b") in want
    assert all(r.key in r.antecedent for r in got)


def test_urls_without_decided_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/b"), (2, None)], "page_id long, url string")
    assert sorted(r.verdict for r in url_rules.judge_urls(pages).collect()) == ["allow", "allow"]
    assert url_rules.judge_urls(pages.limit(0)).isEmpty()
