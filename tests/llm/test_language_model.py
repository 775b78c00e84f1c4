"""The language model against a plain computation, and its probabilities' sum."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plugwatch.llm import language_model
from plugwatch.llm.language_model import RELIABLE, discounts, text_log_probability
from tests.llm.texts import documents, prose


def _tokens(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split() + [None]


class Plain:
    """Katz backoff over dictionaries."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            before = None
            for token in _tokens(text):
                self.words[token] += 1
                self.pairs[before, token] += 1
                before = token
        self.total = sum(self.words.values())
        self.d1, self.d2 = self._discounts(self.words), self._discounts(self.pairs)

    @staticmethod
    def _discounts(counts):
        seen = Counter(counts.values())
        import numpy as np
        return [*discounts(np.array([0] + [seen[r] for r in range(1, RELIABLE + 2)])), 1.0]

    def word(self, w):
        if w in self.words:
            return self.d1[min(self.words[w], RELIABLE + 1)] * self.words[w] / self.total
        return 1 - sum(self.word(x) for x in list(self.words))

    def chance(self, v, w):
        if v not in self.words:
            return self.word(w)
        after = {x: n for (u, x), n in self.pairs.items() if u == v}
        total = self.words[v] + all(n > RELIABLE for n in after.values())
        seen = {x: self.d2[min(n, RELIABLE + 1)] * n / total for x, n in after.items()}
        if w in seen:
            return seen[w]
        return (1 - sum(seen.values())) / (1 - sum(self.word(x) for x in seen)) * self.word(w)


@pytest.mark.parametrize("chunk_bytes", [400, 8 << 20])
def test_scores_equal_a_plain_computation(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", chunk_bytes)
    rows = [(i, " ".join(["the"] * (i % 4) + prose(i, 5 + i % 30, 60))) for i in range(90)]
    rows += [(200, None), (201, ""), (202, "The THE the"), (203, "never seen words"), (204, "\u00c9t\u00e9 the"), (204, "the"), (None, "the")]
    trained = lambda i: i is not None and i % 5 != 0
    model = Plain([t for i, t in rows if trained(i)])
    assert abs(sum(model.chance("the", w) for w in [*model.words, "unseen"]) - 1) < 1e-9
    found = text_log_probability(documents(spark, rows).repartition(3), F.col("doc_id") % 5 != 0).collect()
    want = []
    for i, text in rows:
        tokens, before, score, base = _tokens(text), None, 0.0, 0.0
        for token in tokens:
            score += math.log10(model.chance(before, token))
            base += math.log10((model.words[token] + 0.1) / (model.total + 0.1 * (len(model.words) + 1)))
            before = token
        want.append((i, trained(i), len(tokens), sum(t in model.words for t in tokens), model.total, base, score))
    key = lambda r: (str(r[0]), r[2])
    assert len(found) == len(want)
    for got, exact in zip(sorted(map(tuple, found), key=key), sorted(want, key=key)):
        assert got[:5] == exact[:5]
        assert got[5:] == pytest.approx(exact[5:], rel=1e-5)


def test_without_training_texts(spark):
    found = text_log_probability(documents(spark, [(1, "a b"), (2, None)]), F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in found) == [(1, 3, 0), (2, 1, 0)]
    assert text_log_probability(documents(spark, []), F.lit(True)).count() == 0
