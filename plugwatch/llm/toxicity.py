"""Toxicity score from a small convolutional network trained with numpy.

A word is the sum of hashed embeddings of itself and of its first three to
seven bytes, so inflected and compound forms of a learned word are known
too.  Filters over one, two and three words slide along the text; the two
highest responses of each filter over the whole text feed a logistic output.
Thresholds are set for each language on labelled texts that a first training
leaves out, and the network then learns from all of them; the language is told from the text's own function words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.llm.store import table
from plugwatch.llm.words import Words, mix, text_blocks

# Labelled rows of each class used for training and calibration, and the
# longest such text.  They bound what the training task holds.
SAMPLE_ROWS = 5_000
SAMPLE_CHARS = 50_000
BUCKETS = 1 << 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
PREFIXES = (3, 4, 5, 6, 7)
EPOCHS = 8
# One in so many labelled texts is first left out to set the thresholds; the
# labels of each kind among them that a threshold needs; without them it lies at
# even odds, or for a language at the threshold of all.
LEFT_OUT = 4
LEAST_LABELS = 20
DECISION = 0.7
# Frequent function words by which a text's language is told.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it with", "de": "der die und das ist nicht ein eine den mit",
    "fr": "le les des et un une du est pour dans", "es": "el los las que y del por se una con",
}


def features(words: Words) -> np.ndarray:
    """Embedding buckets of each word: one for the word, one for each of its prefixes."""
    found = [words.hashes]
    data = np.concatenate([words.data, np.zeros(max(PREFIXES), np.uint8)])
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    value = np.zeros(len(words.starts), dtype=np.uint64)
    length = words.ends - words.starts
    for k in range(max(PREFIXES)):
        value = value * np.uint64(257) + np.where(k < length, data[words.starts + k], 0).astype(np.uint64)
        if k + 1 in PREFIXES:
            found.append(mix(value + np.uint64((k + 1) << 60)))
    return np.stack([(f % np.uint64(BUCKETS)).astype(np.int32) for f in found], 1)


def _language_table() -> tuple[np.ndarray, np.ndarray]:
    names = [w for text in FUNCTION_WORDS.values() for w in text.split()]
    hashes = next(text_blocks(pa.array([" ".join(names)])))[2].hashes
    owner = np.repeat(np.arange(len(FUNCTION_WORDS)), [len(t.split()) for t in FUNCTION_WORDS.values()])
    order = np.argsort(hashes)
    return hashes[order], owner[order]


def languages(words: Words) -> np.ndarray:
    """Index of each text's language in FUNCTION_WORDS, or their number if none shows."""
    known, owner = _language_table()
    hashes = words.hashes
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[place] == hashes
    document = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    n = len(FUNCTION_WORDS)
    counts = np.bincount(document[hit] * n + owner[place[hit]],
                         minlength=n * (len(words.bounds) - 1)).reshape(-1, n)
    return np.where(counts.max(1, initial=0) > 0, counts.argmax(1), n)


class Network:
    """The classifier; ``bounds`` delimit the texts in a flat array of word features."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.embedding = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.filters = [draw.normal(0, 0.3, (w * DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = np.full(2 * FILTERS * len(WIDTHS), 0.3, dtype=np.float32)
        self.output[1::2] = -0.3  # half of the filters start as evidence against
        self.bias = np.zeros(1, dtype=np.float32)
        self.shift = np.zeros(len(FUNCTION_WORDS) + 1)

    def pooled(self, buckets: np.ndarray, bounds: np.ndarray):
        """Top two responses of each filter, and the words where they occurred."""
        texts = len(bounds) - 1
        words = self.embedding[buckets].sum(1)
        document = np.repeat(np.arange(texts), np.diff(bounds))
        filled = np.flatnonzero(np.diff(bounds))
        values = np.zeros((texts, 2, len(WIDTHS), FILTERS), dtype=np.float32)
        places = np.full(values.shape, -1)
        padded = np.concatenate([words, np.zeros((max(WIDTHS), DIMENSIONS), np.float32)])
        for k, width in enumerate(WIDTHS):
            response = 0
            for j in range(width):  # words beyond the text's end count as zero
                part = padded[j:j + len(words)]
                if j:
                    last = bounds[document + 1] if len(document) else np.zeros(0, int)
                    part = part * (np.arange(len(words)) + j < last)[:, None]
                response = response + part @ self.filters[k][j * DIMENSIONS:(j + 1) * DIMENSIONS]
            for top in range(2):
                if not len(filled):
                    break
                high = np.maximum.reduceat(response, bounds[:-1][filled], axis=0)
                row = np.searchsorted(filled, document)
                word, unit = np.nonzero(response == high[row])
                values[filled, top, k] = np.maximum(high, 0)
                places[document[word], top, k, unit] = word
                if top == 0:
                    response = response.copy()
                    response[word, unit] = -1
        return values, places, words

    def logits(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        values = self.pooled(buckets, bounds)[0].reshape(len(bounds) - 1, -1)
        return values @ self.output + self.bias[0]

    def scores(self, words: Words) -> np.ndarray:
        """Calibrated probabilities: DECISION is the threshold in every language."""
        logits = self.logits(features(words), words.bounds) - self.shift[languages(words)]
        return 1 / (1 + np.exp(-np.clip(logits + np.log(DECISION / (1 - DECISION)), -30, 30)))


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts])


def _fitted(buckets: list[np.ndarray], labels: np.ndarray, rows: np.ndarray, seed: int) -> Network:
    """A network fitted to the texts at ``rows``."""
    network, draw = Network(seed), np.random.default_rng(seed)
    parameters = [network.embedding, *network.filters, network.output, network.bias]
    squares = [np.full(p.shape, 1e-6, dtype=np.float32) for p in parameters]
    for epoch in range(EPOCHS):
        for batch in np.array_split(draw.permutation(rows), max(1, len(rows) // 64)):
            flat, bounds = _joined([buckets[i] for i in batch])
            values, places, words = network.pooled(flat, bounds)
            pooled = values.reshape(len(batch), -1)
            chance = 1 / (1 + np.exp(-np.clip(pooled @ network.output + network.bias[0], -30, 30)))
            error = ((chance - labels[batch]) / len(batch)).astype(np.float32)
            slopes = [None] * len(parameters)
            slopes[-1], slopes[-2] = error.sum(keepdims=True), pooled.T @ error + 1e-5 * network.output
            back = (error[:, None] * network.output).reshape(values.shape) * (values > 0)
            touching, amounts = [], []
            for k, width in enumerate(WIDTHS):
                text, top, unit = np.nonzero((back[:, :, k] != 0) & (places[:, :, k] >= 0))
                word, amount = places[text, top, k, unit], back[text, top, k, unit]
                slope = np.zeros_like(network.filters[k])
                for j in range(width):
                    inside = word + j < bounds[text + 1]
                    at, own, part = word[inside] + j, unit[inside], amount[inside, None]
                    block = slice(j * DIMENSIONS, (j + 1) * DIMENSIONS)
                    np.add.at(slope[block].T, own, part * words[at])
                    touching.append(flat[at].ravel())
                    amounts.append(np.repeat(part * network.filters[k][block].T[own], flat.shape[1], axis=0))
                slopes[1 + k] = slope
            touched, where = np.unique(np.concatenate(touching), return_inverse=True)
            slope = np.zeros((len(touched), DIMENSIONS), dtype=np.float32)
            np.add.at(slope, where, np.concatenate(amounts))
            squares[0][touched] += slope ** 2
            network.embedding[touched] -= 0.1 * slope / np.sqrt(squares[0][touched])
            for p, s, g in zip(parameters[1:], squares[1:], slopes[1:]):
                s += g ** 2
                p -= 0.05 * g / np.sqrt(s)
    return network


def train(texts: list[str], labels: np.ndarray, weights: np.ndarray, seed: int = 1) -> Network:
    """Fit on all texts, with thresholds from a network that had not seen the texts it judges."""
    buckets, language = [], []
    for _, _, words in text_blocks(pa.array(texts, pa.string())):
        found = features(words)
        buckets += [found[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        language += languages(words).tolist()
    if not texts or labels.min() == labels.max():
        network = Network(seed)
        network.output[:] = 0
        network.bias[0] = 5.0 if len(labels) and labels.max() else -5.0
        return network
    every = np.random.default_rng(seed).permutation(len(texts))
    judged, rest = np.split(every, [max(1, len(every) // LEFT_OUT)])
    judge = _fitted(buckets, labels, rest, seed)
    logits = np.concatenate([judge.logits(*_joined([buckets[i] for i in rows]))
                             for rows in np.array_split(judged, max(1, len(judged) // 64))])
    network = _fitted(buckets, labels, every, seed)
    language, labels, weights = np.array(language)[judged], labels[judged], weights[judged]
    for k in (slice(None), *range(len(FUNCTION_WORDS))):  # all languages first, then each by itself
        own = language == k if isinstance(k, int) else np.ones(len(labels), dtype=bool)
        if min(labels[own].sum(), (1 - labels[own]).sum()) >= LEAST_LABELS:
            network.shift[k] = _threshold(logits[own], labels[own], weights[own])
    return network


def _threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The cut with the best F1, in the middle of the gap that it falls into."""
    order = np.argsort(-logits)
    logits, labels, weights = logits[order], labels[order], weights[order]
    hits = np.cumsum(labels * weights)
    if not len(hits) or not hits[-1]:
        return 0.0
    f1 = 2 * hits / (np.cumsum(weights) + hits[-1])
    f1[:-1][logits[:-1] == logits[1:]] = 0
    best = int(f1.argmax())
    return float(logits[best] + logits[min(best + 1, len(logits) - 1)]) / 2


def _drawn(documents: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str,
           rows: int, chars: int) -> tuple[DataFrame, dict[int, int]]:
    """(id, text, label) of up to ``rows`` labelled documents of each class, and the number of all labels by class."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(rows)
        drawn = part if drawn is None else drawn.union(part)
    found = (documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .where(F.length("text") <= chars).join(F.broadcast(drawn), "id"))
    return found, totals


def _weights(label: np.ndarray, totals: dict[int, int]) -> np.ndarray:
    counts = np.bincount(label, minlength=2)
    return np.array([totals[k] / counts[k] for k in label.tolist()])


def labelled_sample(documents: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str,
                    rows: int, chars: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, labels and weights of up to ``rows`` labelled documents of each class.

    Which rows are drawn depends on their ids' hash alone.  A row's weight is
    the number of labelled rows that it stands for.
    """
    drawn, totals = _drawn(documents, labels, label_col, id_col, text_col, rows, chars)
    found = sorted(drawn.collect(), key=lambda r: (r.id, r.label, r.text))
    label = np.array([r.label for r in found], dtype=np.int64)
    return [r.text for r in found], label, _weights(label, totals)


def _fit(batches: Iterator[pa.RecordBatch], totals: dict[int, int]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += batch.column("text").to_pylist()
        labels += batch.column("label").to_pylist()
    label = np.array(labels, dtype=np.int64)
    yield pa.record_batch({"network": pa.array([pickle.dumps(train(texts, label, _weights(label, totals)))])})


def _learned(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> Network:
    """The network fitted by a task to the labelled sample; the driver receives its weights alone."""
    drawn, totals = _drawn(documents, labels, "toxic", id_col, text_col, SAMPLE_ROWS, SAMPLE_CHARS)
    sample = drawn.repartition(1).sortWithinPartitions("id", "label", "text").select("text", "label")
    fitted = sample.mapInArrow(partial(_fit, totals=totals), "network binary").collect()
    return pickle.loads(fitted[0].network) if fitted else train([], np.zeros(0, np.int64), np.zeros(0))


def toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Score every document from 0 to 1: ``id_col``, ``score``, ``predicted`` (1 from DECISION up).

    ``labels`` (``id_col``, ``toxic`` 0/1; null is ignored) teach the
    classifier.  Null and empty texts get the score of a text without words.
    Without labels of both kinds every score is near the one label seen, or 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_learned(documents, labels, id_col, text_col))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in text_blocks(batch.column("text"), 1 << 20):
                scores = shared.value.scores(words)
                yield pa.record_batch({"id": batch.column("id").slice(begin, end - begin),
                                       "score": pa.array(scores.astype(np.float64))})

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def held_out(doc_id, parts: int, part: int):
    """Whether a document's labels are kept from training: crc32 of its id's text, mod ``parts``."""
    return F.crc32(doc_id.cast("string")) % parts == part


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels."""
    kept_out = held_out(F.col("doc_id"), 3, 1)
    scored = toxicity(table(spark, tables_dir, "documents"),
                      table(spark, tables_dir, "labels").where(~kept_out))
    return scored.select("doc_id", kept_out.alias("held_out"), "score", "predicted")
