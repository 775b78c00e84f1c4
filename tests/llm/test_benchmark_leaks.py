"""Benchmark passages planted in made-up texts."""

from __future__ import annotations

import numpy as np

from plugwatch.llm.benchmark_leaks import BLOCKS, RADIUS, ItemIndex, benchmark_passages
from tests.llm.texts import documents, prose


def test_planted_items_are_found_and_nothing_else(spark):
    items = [(i, " ".join(prose(500 + i, 15 + i % 45))) for i in range(60)]
    items += [(100, None), (101, ""), (102, "three word item")]
    rows, want = [], set()
    for i in range(200):
        words = prose(i, 20 + i * 3)
        if i % 3 == 0:
            item = items[i % 60][1].split()
            if i % 2:
                item[0], item[-1] = "(" + item[0].upper(), item[-1] + ")**"  # glued to what stands around
                item[len(item) // 2:len(item) // 2] = []
            at = (i * 7) % len(words)
            words[at:at] = item
            want.add((i, i % 60))
        rows.append((i, " ".join(words)))
    rows += [(900, items[5][1]), (901, None), (902, ""), (903, "THREE  word\nitem"), (None, items[6][1]),
             (904, items[7][1] + " " + items[7][1]), (904, items[7][1])]
    want |= {(900, 5), (903, 102), (None, 6), (904, 7)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    assert all(r.similarity >= 0.8 for r in found)
    assert benchmark_passages(documents(spark, rows), benchmark.limit(0)).count() == 0
    assert benchmark_passages(documents(spark, []), benchmark).count() == 0


def test_items_that_are_whole_documents_are_all_found(spark):
    items = [(i, " ".join(prose(2000 + i, 200 if i % 2 else 15 + i % 45))) for i in range(600)]
    found = benchmark_passages(documents(spark, items), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start_word, r.distance) for r in found.collect()} == {(i, i, 0, 0) for i, _ in items}


def test_block_tables_find_every_fingerprint_within_the_radius():
    draw = np.random.default_rng(1)
    index = ItemIndex([(i, " ".join(prose(i, 30))) for i in range(80)], 5)  # more than are compared directly
    ((prints, _, tables),) = index.lengths.values()
    for _ in range(300):
        item = draw.integers(len(prints))
        flipped = prints[item]
        for bit in draw.choice(64, RADIUS, replace=False):
            flipped ^= np.uint64(1) << np.uint64(bit)
        blocks = np.array([flipped]).view(np.uint16)
        assert any(item in owners[begins[b]:begins[int(b) + 1]] for b, (_, begins, owners) in zip(blocks, tables))
    assert len(blocks) == BLOCKS
