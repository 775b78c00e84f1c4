"""Removal of lines shared between sites."""

from __future__ import annotations

import random

from plugwatch.llm.line_spread import remove_spread_lines, spread_lines
from tests.llm.texts import documents


def test_shared_lines_stay_in_their_first_document(spark):
    rows = [(1, "own one two\nshared by all sites\nYes", "a"), (2, "  shared by all sites \nown three four\nYes", "b"),
            (3, "shared by all sites", "c"), (4, "on two sites only", "a"), (5, "on two sites only", "b"),
            (6, "on two sites only", "a"), (7, None, "a"), (8, "", "b"), (9, "shared by all sites\n\nend of text", None),
            (None, "shared by all sites", "d"), (10, "own\n\n\nlines stay here", "d"), (10, "own\n\n\nlines stay here", "d")]
    found = remove_spread_lines(documents(spark, rows), least_sites=3)
    assert found.columns == ["doc_id", "text", "source", "id", "key", "block", "removed_lines"]
    assert sorted(((r.doc_id, r.text, r.removed_lines) for r in found.collect()), key=str) == sorted([
        (1, "own one two\nshared by all sites\nYes", 0), (2, "own three four\nYes", 1), (3, "", 1),
        (4, "on two sites only", 0), (5, "on two sites only", 0), (6, "on two sites only", 0), (7, None, 0),
        (8, "", 0), (9, "\nend of text", 1), (None, "shared by all sites", 0),
        (10, "own\n\n\nlines stay here", 0), (10, "own\n\n\nlines stay here", 0)], key=str)


def test_a_line_on_two_sites_is_shared(spark):
    rows = [(1, "on two sites only", "a"), (2, "on two sites only\nmy own line", "b"), (3, "on two sites only", "a"),
            (4, "on one site only", "a"), (5, "on one site only", "a"), (6, "on one site only", None)]
    found = remove_spread_lines(documents(spark, rows))
    assert {r.doc_id: r.text for r in found.collect()} == {
        1: "on two sites only", 2: "my own line", 3: "", 4: "on one site only", 5: "on one site only",
        6: "on one site only"}


def test_spread_equals_exact_counts_around_the_threshold(spark):
    rows = [(100 * k + i, f"line number {k}", f"site{i}") for k in range(1, 60) for i in range(k)]
    found = spread_lines(documents(spark, rows), least_sites=30)
    assert {r.first_id for r in found.collect()} == {100 * k for k in range(30, 60)}


def test_empty_table(spark):
    assert remove_spread_lines(documents(spark, [])).count() == 0


def test_removal_equals_plain_removal(spark):
    draw = random.Random(7)
    pool = [f"{a} {b} {c}" for a in "pq" for b in "rst" for c in "uvwxyz"] + ["", "two words", " p r u "]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randrange(1, 5))), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(80)]

    holders = {}
    for i, text, site in rows:
        for line in {x.strip() for x in text.split("\n") if len(x.split()) >= 3}:
            holders.setdefault(line, []).append((i, site))
    first = {line: min(i for i, _ in found) for line, found in holders.items() if len({s for _, s in found if s}) >= 3}
    assert 0 < len(first) < len(holders)
    expected = {i: "\n".join(x for x in text.split("\n") if first.get(x.strip(), i) == i) for i, text, _ in rows}
    assert {r.doc_id: r.text for r in remove_spread_lines(documents(spark, rows), least_sites=3).collect()} == expected
