"""Collocations against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from plugwatch.llm import phrases
from plugwatch.llm.phrases import collocations


def _brute(rows, least, top):
    totals, counts = Counter(), {}
    for lang, text in rows:
        lang, text = lang or "und", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            found = counts.setdefault(lang, Counter())
            for size in range(1, 5):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        covered = set()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                covered |= {q for i in range(len(p) - size + 1) if 100 * a >= 80 * candidates[q := p[i:i + size]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def _texts(n):
    draw = random.Random(3)
    fixed = ["new york city hall", "As A rule", "straße ñu", "a a a a a", "x y", "once upon a time"]
    for i in range(n):
        words = [draw.choice(fixed) if draw.random() < 0.3 else f"w{int(40 * draw.random() ** 2)}" for _ in range(60)]
        yield draw.choice(["en", "fr", None]), "".join(w + draw.choice([" ", " ", "\t", ", ", "\n", " . "]) for w in words)


@pytest.mark.parametrize("group_prefixes", [4 << 20, 16])
def test_equal_to_plain_counts(spark, monkeypatch, group_prefixes):
    monkeypatch.setattr(phrases, "GROUP_PREFIXES", group_prefixes)
    rows = [*_texts(150), (None, None), ("en", ""), ("de", "only few words"), ("en", "...\n!")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long").repartition(3)
    for top in (2000, 7):
        found = collocations(documents, least=10, top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        want = _brute(rows, 10, top)
        assert len(want) > 10 and sorted(map(tuple, found.collect())) == want


def test_no_phrases(spark):
    documents = spark.createDataFrame([("en", "a b")], "lang string, text string")
    assert collocations(documents).count() == 0
    assert collocations(documents.limit(0)).count() == 0


def test_memory_of_a_counting_task():
    """A task that counts millions of positions holds them in small parts."""
    text = " ".join(f"w{k * k % 4999}" for k in range(50_000))
    batch = pa.record_batch({"text": [text] * 100, "language": pa.array([7] * 100, pa.int64())})
    [pairs, *_] = phrases._prefix_counts(iter([batch.slice(0, 1)]))
    frequent = SimpleNamespace(value=np.sort(pairs.column("prefix").to_numpy().view(np.uint64)))
    tracemalloc.start()
    total = sum(np.sum(part.column("n").to_numpy()) for part in phrases._leaves(iter([batch]), frequent, 0, 0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == 100 * 49_999
    assert peak < 250 << 20, peak
