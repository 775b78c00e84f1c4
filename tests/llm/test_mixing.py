"""Word budgets and what the mix takes."""

from __future__ import annotations

import re

from plugwatch.llm.mixing import mix_sources
from tests.llm.texts import documents, prose


def _targets(sizes):
    """Shares of all words by weight, cut at three times a source's size until all fit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, open_sources, left = {}, set(order), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit > 3 * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_sources}
        target |= {s: 3.0 * sizes[s] for s in full}
        open_sources -= full
        left -= sum(3 * sizes[s] for s in full)
    return target


def test_taken_words_meet_the_targets(spark):
    n = {"b": 900, "a": 40, "c": 150, "d": 3, None: 60, "e": 200}
    rows = [(1000 * k + i, " ".join(prose(i, 1 + i % 50)), source)
            for k, (source, count) in enumerate(n.items()) for i in range(count)]
    rows += [(90001, None, "a"), (90002, "", "f"), (90003, "one\u00a0word two", "b"), (90003, "one\u00a0word two", "b")]
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    found = mix_sources(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    want, taken = _targets(sizes), dict.fromkeys(sizes, 0)
    for r in found:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
        taken[r.source] += r.taken
    for source, words in taken.items():
        assert abs(words - want[source]) <= 25.0 + 1e-6, source
    again = mix_sources(documents(spark, rows[::-1]).repartition(3)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_tables_without_words(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    found = mix_sources(documents(spark, [(1, None), (2, "")])).collect()
    assert [(r["size"], r.target, r.taken) for r in found] == [(0, 0.0, 0)] * 2
