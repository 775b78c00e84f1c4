"""Text quality by a vote of the nearest labelled texts.

A text's terms are its words, their shapes (``WORD!!`` and ``OTHER!!`` have one
shape) and whether a word only repeats the one before it.  Latent semantic analysis of a labelled sample gives each term a
short vector; a text's vector is the sum of its terms'.  The labelled vectors
go to every executor, where each document's cosine with all of them is
computed in blocks, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.llm.store import table
from plugwatch.llm.toxicity import held_out, labelled_sample
from plugwatch.llm.words import Words, text_blocks

# Labelled rows of each class, and the longest such text: what the driver
# holds, and (as vectors of DIMENSIONS numbers) what executors receive.
SAMPLE_ROWS = 2_500
SAMPLE_CHARS = 50_000
TERMS = 1 << 13
DIMENSIONS = 32
NEIGHBOURS = 15
DECISION = 0.3

# Letters of one kind and digits look alike in a word's shape; other characters
# stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A"):ord("Z") + 1] = 1
_SHAPE[ord("a"):ord("z") + 1] = 2
_SHAPE[128:] = 2
_SHAPE[ord("0"):ord("9") + 1] = 3


def terms(words: Words) -> np.ndarray:
    """Three term numbers for each word: its shape (runs of one kind cut to one), itself, repetition."""
    shape = _SHAPE[words.data]
    kept = np.ones(len(shape), dtype=bool)
    kept[1:] = shape[1:] != shape[:-1]
    kept[words.starts] = True
    offsets = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
    shapes = Words(shape[kept], offsets)
    hashes, half = words.hashes, np.uint64(TERMS // 2 - 1)
    repeats = np.zeros(len(hashes), dtype=np.uint64)
    repeats[1:] = hashes[1:] == hashes[:-1]
    return np.stack([repeats, shapes.hashes % half + np.uint64(2),
                     hashes % half + half + np.uint64(2)], 1).astype(np.int32)


def _counts(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(terms, damped counts) of each text."""
    found = terms(words)
    for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
        counts = np.bincount(found[begin:end].ravel(), minlength=1)
        present = np.flatnonzero(counts)
        yield present, np.sqrt(counts[present]).astype(np.float32)


class LabelledSpace:
    """Term vectors and the labelled texts' positions."""

    def __init__(self, texts: list[str], labels: np.ndarray, weights: np.ndarray):
        rows = [c for _, _, words in text_blocks(pa.array(texts, pa.string())) for c in _counts(words)]
        matrix = np.zeros((len(rows), TERMS), dtype=np.float32)
        for row, (present, counts) in zip(matrix, rows):
            row[present] = counts
        rarity = np.log((1 + len(rows)) / (1 + (matrix > 0).sum(0))).astype(np.float32) + 1
        matrix *= rarity
        matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
        # Truncated singular value decomposition by subspace iteration.
        basis = np.random.default_rng(1).normal(size=(TERMS, DIMENSIONS + 8)).astype(np.float32)
        for _ in range(4):
            basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0] if len(rows) else basis
        placed = matrix @ basis
        turn = np.linalg.eigh(placed.T @ placed)[1][:, ::-1]  # strongest directions first
        self.vectors = (rarity[:, None] * (basis @ turn[:, :DIMENSIONS])).astype(np.float32)
        self.known = self._unit(rows)
        self.labels, self.weights = labels.astype(np.float32), weights.astype(np.float32)

    def _unit(self, rows) -> np.ndarray:
        placed = np.array([counts @ self.vectors[present] for present, counts in rows],
                          dtype=np.float32).reshape(-1, DIMENSIONS)
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)

    def scores(self, words: Words) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by similarity."""
        placed = self._unit(list(_counts(words)))
        if not len(self.known):
            return np.zeros(len(placed))
        found = []
        for block in np.array_split(placed, max(1, len(placed) // 256)):
            cosine = block @ self.known.T
            k = min(NEIGHBOURS, len(self.known))
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            vote = np.maximum(np.take_along_axis(cosine, near, 1), 1e-3) ** 8 * self.weights[near]
            found.append((vote * self.labels[near]).sum(1) / vote.sum(1))
        return np.concatenate(found)


def quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Score every document from 0 to 1: ``id_col``, ``score``, ``predicted`` (1 from DECISION up).

    ``labels`` (``id_col``, ``quality`` 0/1; null is ignored) name good and bad
    texts.  A null or empty text is as near to every labelled text as to any
    other, so a few of them vote evenly.  Without labels every score is 0.
    """
    space = LabelledSpace(*labelled_sample(
        documents, labels, "quality", id_col, text_col, SAMPLE_ROWS, SAMPLE_CHARS))
    shared = documents.sparkSession.sparkContext.broadcast(space)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in text_blocks(batch.column("text")):
                yield pa.record_batch({
                    "id": batch.column("id").slice(begin, end - begin),
                    "score": pa.array(np.clip(shared.value.scores(words), 0, 1).astype(np.float64))})

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from four fifths of the labels."""
    kept_out = held_out(F.col("doc_id"), 5, 0)
    scored = quality(table(spark, tables_dir, "documents"),
                     table(spark, tables_dir, "labels").where(~kept_out))
    return scored.select("doc_id", kept_out.alias("held_out"), "score", "predicted")
