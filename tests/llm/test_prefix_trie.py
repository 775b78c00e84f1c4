"""The trie of conversation openings against one built in plain Python."""

from __future__ import annotations

import hashlib
import random

from plugwatch.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, block string, n_convs int"


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Rows of the trie of {conversation: turns}."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, list[tuple]] = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[c] for c in below) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[c] for c in below)
    ended = {path: ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(path)))) for path, ids in members.items()}
    return sorted((min(ids), len(path), min(members[path[:-1]]) if path else -1, len(ids), len(children.get(path, [])),
                   leaves[path], saved[path], hashlib.sha256(ended[path].encode()).hexdigest()) for path, ids in members.items())


def found_trie(result) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in result.collect())


def _table(spark, conversations):
    rows = [(conv, k, *turn, "x", 1) for conv, turns in conversations.items() for k, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_equals_plain_trie(spark):
    draw = random.Random(5)
    conversations: dict[int, list] = {}
    for conv in range(400):  # turns made up for the test; many begin like an earlier conversation
        start = conversations[draw.randrange(conv)] if conv and draw.random() < 0.7 else []
        start = start[:draw.randrange(len(start) + 1)]
        conversations[conv * 37] = conversations[conv] = start + [
            (draw.choice(["user", "tool"]), draw.choice(["é", "ab", ""]) * draw.randrange(9)) for _ in range(draw.randrange(12))]
    conversations[50_000] = [("user", f"t{k}") for k in range(700)]  # one long conversation
    conversations[50_001] = conversations[50_000][:333]
    empty = [c for c, turns in conversations.items() if not turns]
    assert empty
    ids = spark.createDataFrame([(c,) for c in [*conversations, *conversations]], "conv_id long")
    result = prefix_trie(_table(spark, conversations), ids)
    assert found_trie(result) == brute_trie(conversations)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "a", "x", 1), (1, None, None, "first", "x", 1), (1, 2, "user", None, "x", 1),
            (2, 7, "", "first", "x", 1), (2, 7, "", "first", "x", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found_trie(prefix_trie(turns)) == brute_trie({1: [("", "first"), ("user", "")], 2: [("", "first"), ("", "first")]})
    assert prefix_trie(turns.limit(0)).count() == 0
    only = prefix_trie(turns.limit(0), spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert found_trie(only) == brute_trie({3: [], 4: []})
