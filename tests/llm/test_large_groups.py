"""Near copies in large groups against comparing all pairs, on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from monthwise.llm import identifiers, near_copies, packing


def shingles(text, words):
    found = text.lower().split()
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def plain_components(texts, words, percent):
    sets = {i: shingles(t or "", words) for i, t in texts}
    smallest = {i: i for i in sets}

    def root(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for a, sa in sets.items():
        for b, sb in sets.items():
            if a < b and sa and 100 * len(sa & sb) >= percent * len(sa | sb):
                x, y = sorted((root(a), root(b)))
                smallest[y] = x
    return {i: root(i) for i in sets}


@pytest.fixture(scope="module")
def group():
    """One text changed in many places: most copies lie near the threshold, chains link some of them."""
    draw = np.random.default_rng(11)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(320):
        words = list(base)
        for at in draw.choice(120, draw.integers(0, 11), replace=False):
            words[at] = f"n{draw.integers(0, 60)}"
        texts.append((i, " ".join(words)))
    texts += [(1000 + i, t + f" tail{i // 4}") for i, t in texts[:40]]
    return [*texts, (2000, None), (2001, " "), (2002, "alone")]


@pytest.mark.parametrize("rare,block", [(3, 50), (100, 16_384)])
def test_no_link_of_a_large_group_is_lost(spark, group, monkeypatch, rare, block):
    monkeypatch.setattr(near_copies, "RARE", rare)
    monkeypatch.setattr(near_copies, "BLOCK", block)
    monkeypatch.setattr(near_copies, "NEIGHBOURS", 1)  # leaves most links to the bound
    docs = spark.createDataFrame(group, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(docs, words=2).collect()}
    want = plain_components(group, 2, 80)
    assert got == want and len(set(want.values())) > 3


def test_columns_of_any_name_stay(spark, group):
    names = ["doc_id", "text", "_gone", "node", "key", "component_id"]
    docs = spark.createDataFrame([(i, t, 1, 2, 3, 4) for i, t in group[:20]], ", ".join(f"{n} {'string' if n == 'text' else 'long'}" for n in names))
    kept = near_copies.drop_near_copies(docs, words=2)
    assert kept.columns == names and 0 < kept.count() < 20


def test_masking_keeps_columns_of_any_name(spark):
    # made-up contact data
    docs = spark.createDataFrame([(1, "to a@b.example now", 5, 6, 7), (None, None, 5, 6, 7)],
                                 "doc_id long, text string, _id long, _key long, _spans long")
    assert sorted(map(tuple, identifiers.mask_identifiers(docs).collect()), key=str) == [
        (1, "to [EMAIL] now", 5, 6, 7), (None, None, 5, 6, 7)]


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is not None:
            rooms.remove(room)
        rooms.append((capacity if room is None else room) - length)
    return len(rooms)


def test_packing_is_never_worse_than_best_fit():
    draw = np.random.default_rng(0)
    cases = [(100, [61, 52, 51, 48, 46, 43, 42, 15, 13, 13, 12])]
    cases += [(c, draw.integers(1, c + 1, draw.integers(0, 60)).tolist()) for c in draw.integers(5, 120, 400).tolist()]
    for capacity, lengths in cases:
        counts = np.bincount(lengths, minlength=capacity + 1)
        plain = plain_best_fit(lengths, capacity)
        for plan, most in ((packing.best_fit_plan(counts, capacity), plain), (packing.plan_sequences(counts, capacity), plain)):
            placed = np.zeros(capacity + 1, int)
            for filling, times in plan:
                assert sum(filling) <= capacity
                np.add.at(placed, filling, times)
            assert (placed == counts).all() and sum(times for _, times in plan) <= most
    assert sum(times for _, times in packing.plan_sequences(np.bincount(cases[0][1], minlength=101), 100)) == 4
