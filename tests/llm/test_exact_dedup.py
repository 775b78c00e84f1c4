"""Exact copies against a plain grouping, and the code of the exchanged lists."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plugwatch.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from tests.llm.texts import documents, prose


@settings(max_examples=60, deadline=None)
@given(st.sets(st.integers(0, 2 ** 40), max_size=200))
def test_lists_survive_coding(values):
    own = np.array(sorted(values), dtype=np.uint64)
    bits, code = golomb_encode(own)
    assert golomb_decode(code, bits, len(own)).tolist() == own.tolist()


def test_groups_equal_a_plain_grouping(spark):
    long = " ".join(prose(1, 30_000))
    rows = [(i, " ".join(prose(i % 70, 20))) for i in range(200)]
    rows += [(900, "a  b\t c"), (901, "a b c"), (902, "a b c "), (903, None), (904, ""), (905, " "), (906, "\n\n"),
             (907, "A b c"), (908, long), (909, long), (910, "a\u00a0b c"), (911, "x"), (911, "x"), (None, "a b c")]
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = set()
    for text, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        want |= {(i, keep, len(ids), i == keep, sha) for i in ids}
    found = exact_duplicates(documents(spark, rows).repartition(5)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == want


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
