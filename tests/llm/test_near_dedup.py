"""Near copies against the components of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from plugwatch.llm import near_dedup
from plugwatch.llm.components import connected_components
from plugwatch.llm.near_dedup import near_duplicates
from tests.llm.texts import documents, prose


def _shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return set()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def _brute(rows, size):
    numbers = {}
    sets = {i: {numbers.setdefault(s, len(numbers)) for s in _shingles(t, size)} for i, t in rows if i is not None}
    label = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 180 * len(sets[a] & sets[b]) >= 80 * (len(sets[a]) + len(sets[b]))]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


def _changed(words, n, seed):
    draw, words = random.Random(seed), list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def test_components_equal_those_of_all_pairs(spark):
    rows, next_id = [], 0
    for group in range(40):
        base = prose(group, 150)
        for copy in range(1 + group % 4):
            rows.append((next_id, _changed(base, 3 * copy, next_id)))
            next_id += 1
    hot = prose(777, 200)
    rows += [(1000 + i, _changed(hot, 4, i)) for i in range(150)]  # one large group of near copies
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "One"), (5004, "one"), (5005, "two"),
             (5006, " ".join(prose(5, 40_000)))]
    for size in (2, 5):
        found = near_duplicates(documents(spark, rows).repartition(4), shingle_words=size).collect()
        assert {tuple(r) for r in found} == _brute(rows, size)


def test_copies_of_very_long_texts(spark):
    words = "transform(sequence({}, 299999), k -> concat(id % 6, 'w', k))"
    texts = spark.range(12).selectExpr(
        "id doc_id", f"array_join(if(id < 6, {words.format(0)}, {words.format(15000)}), ' ') text")
    found = near_duplicates(texts.repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 6 for i in range(12)}


def test_many_copies_linked_only_through_their_original(spark):
    original = [f"w{k}" for k in range(300)]
    rows = [(500, " ".join(original))]
    for i in range(1000):
        words = list(original)
        for place in random.Random(i).sample(range(300), 15):
            words[place] = f"new{i}x{place}"
        rows.append((i + (i >= 500), " ".join(words)))
    want = _brute(rows, 2)
    assert len({component for _, _, component, _ in want}) == 1
    found = near_duplicates(documents(spark, rows).repartition(4), shingle_words=2).collect()
    assert {tuple(r) for r in found} == want


def test_copies_of_several_originals_that_are_almost_near(spark):
    """Six originals share most regions, and each of their copies is near its own original alone."""
    base, rows = [f"w{k}" for k in range(300)], []
    for group in range(6):
        original = list(base)
        for place in range(5 + 3 * group, 300, 33):
            original[place] = f"own{group}x{place}"
        rows.append((len(rows), " ".join(original)))
        for _ in range(60 + 20 * group):
            words = list(original)
            for place in random.Random(len(rows)).sample(range(300), 15):
                words[place] = f"new{len(rows)}x{place}"
            rows.append((len(rows), " ".join(words)))
    want = _brute(rows, 2)
    found = near_duplicates(documents(spark, rows).repartition(4), shingle_words=2).collect()
    assert {tuple(r) for r in found} == want


def test_links_of_a_large_group_grow_with_its_documents(spark, monkeypatch):
    """Thousands of pairs are near; only as many as join the group become links."""
    numbers = []

    def counted(links):
        numbers.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(near_dedup, "connected_components", counted)
    rows = []
    for i in range(400):
        words = [f"w{k}" for k in range(300)]
        for place in random.Random(i).sample(range(300), 9):
            words[place] = f"new{i}x{place}"
        rows.append((i, " ".join(words)))
    found = near_duplicates(documents(spark, rows).repartition(4), shingle_words=2)
    assert {r.component_id for r in found.collect()} == {0}
    assert max(numbers) < 4 * len(rows), numbers


def test_null_and_repeated_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    found = near_duplicates(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=str) == [
        (1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {90: 90, 95: 90, 100: 90}
