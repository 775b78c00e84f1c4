"""Made-up texts for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, id string, key string, block string"


def prose(seed: int, n_words: int, vocabulary: int = 3000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{int(vocabulary * draw.random() ** 2)}" for _ in range(n_words)]


def documents(spark, rows):
    """Documents (id, text[, source]) with further columns whose names the operators use inside."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "a", "x", "y", "z") for r in rows]
    return spark.createDataFrame(full, SCHEMA)
