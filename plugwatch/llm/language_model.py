"""Log probability of texts under a bigram model with Katz backoff.

p(w | v) = d(r) r / c(v)     if the pair was seen r times in training,
p(w | v) = a(v) p(w)         otherwise,
and p(w) is the discounted share of w, or what is left for unknown words.
Good-Turing discounts d(r) come from the corpus's counts of counts, and a(v)
makes the probabilities after v add up to exactly one.

Counts of all words and pairs are far too large to send to every task, and a
row for every token would be too slow.  Texts are therefore packed into chunks.
A chunk sends each owner (a range of hashes) the distinct words it needs, with
its own training counts, in one compressed row; the owner adds up all chunks'
counts and answers each chunk in the order of its question.  Pairs are asked
in the same way by their first word.  Pairs after a very frequent word are
dealt to several owners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.llm.store import stored, table
from plugwatch.llm.toxicity import held_out
from plugwatch.llm.words import constants, mix, text_blocks

CHUNK_BYTES = 8 << 20
TEXT_LEVEL = 6
LEAST_OWNERS = 16
# Owners among which the pairs after one very frequent word are dealt.
SHARES = 8
# Counts above this are taken at face value (no discount).
RELIABLE = 5
END = constants(1, 99)[0]


def pack(values: np.ndarray, level: int = 1) -> bytes:
    raw = np.ascontiguousarray(values).tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", level).compress(raw, asbytes=True) if raw else b""


def unpack(code: bytes, kind: type) -> np.ndarray:
    if not code:
        return np.zeros(0, dtype=kind)
    return np.frombuffer(pa.decompress(code[8:], int.from_bytes(code[:8], "little"), "zstd", asbytes=True), kind)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Factor for counts 0..RELIABLE from n[1..RELIABLE + 1], the numbers of items seen so often.

    Good-Turing as Katz scales it; where the numbers are too irregular for
    that, as in small corpora, a constant is subtracted instead.
    """
    n = counts_of_counts.astype(float)
    r = np.arange(RELIABLE + 1)
    with np.errstate(all="ignore"):
        tail = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
        if not np.all((factor[1:] > 0) & (factor[1:] < 1)):
            factor = 1 - (n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5) / r
    factor[0] = 0
    return factor


class Model:
    """Unigram totals and discounts; ``pairs`` are the discounts of pair counts."""

    def __init__(self, tokens: int, distinct: int, counts_of_counts: np.ndarray):
        self.tokens, self.distinct = tokens, distinct
        self.words = discounts(counts_of_counts)
        kept = (self.words * np.arange(RELIABLE + 1) * counts_of_counts[:RELIABLE + 1]).sum()
        low = (np.arange(RELIABLE + 1) * counts_of_counts[:RELIABLE + 1]).sum()
        self.unknown = (low - kept) / tokens if tokens and low else 1 / (tokens + 1)
        self.scale = 1.0 if low or not tokens else tokens / (tokens + 1)
        self.pairs = self.words

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words seen so often; the unknown word's for 0."""
        factor = np.where(counts > RELIABLE, 1.0, self.words[np.minimum(counts, RELIABLE)])
        return np.where(counts > 0, self.scale * factor * counts / max(1, self.tokens), self.unknown)


class Chunk:
    """Tokens of a chunk's texts: distinct ``words`` (sorted), and each token as an index into them."""

    def __init__(self, row):
        ends = np.cumsum([0, *row.sizes]).astype(np.int32)
        texts = pa.StringArray.from_buffers(len(row.sizes), pa.py_buffer(ends), pa.py_buffer(unpack(row.text, np.uint8)))
        tokens, self.lengths = [], []
        for _, _, words in text_blocks(texts):
            hashes, bounds = words.hashes, words.bounds
            tokens.append(np.insert(hashes, bounds[1:], END))
            self.lengths.append(np.diff(bounds) + 1)
        self.lengths = np.concatenate(self.lengths)
        self.words, self.tokens = np.unique(np.concatenate(tokens), return_inverse=True)
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.trained = np.array(row.trained, dtype=bool)[self.document]
        # A text's first word follows the end of another text.
        before = np.roll(self.tokens, 1)
        before[np.cumsum(self.lengths) - self.lengths] = np.searchsorted(self.words, END)
        self.pairs, self.pair = np.unique(before * len(self.words) + self.tokens, return_inverse=True)

    def word_owner(self, owners: int) -> np.ndarray:
        return ((self.words >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)

    def asked_pairs(self, counts: np.ndarray, model: Model, owners: int):
        """(first, second, owner, order): the pairs after known words, and their order by owner."""
        first, second = np.divmod(self.pairs, len(self.words))
        owner = self.word_owner(owners)[first]
        frequent = counts[first] * owners > model.tokens
        share = (self.words[second] % np.uint64(SHARES)).astype(np.int64)
        owner = np.where(frequent, (owner + share) % owners, owner)
        known = np.flatnonzero(counts[first] > 0)
        return first, second, owner, known[np.argsort(owner[known], kind="stable")]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack texts, one after another, into rows of about CHUNK_BYTES.

    The texts are written and sent more than once, so they are compressed well.
    """
    task, number = TaskContext.get().partitionId(), 0
    rows, size = [], 0

    def packed() -> pa.RecordBatch:
        ids, texts, trained = zip(*rows)
        coded = [text.encode("utf-8", "surrogatepass") for text in texts]
        return pa.record_batch({"chunk": pa.array([(task << 32) + number]), "ids": pa.array([ids], pa.list_(pa.int64())),
                                "trained": pa.array([trained], pa.list_(pa.bool_())),
                                "sizes": pa.array([[len(text) for text in coded]], pa.list_(pa.int32())),
                                "text": pa.array([pack(np.frombuffer(b"".join(coded), np.uint8), TEXT_LEVEL)])})

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "trained"))):
            rows.append(row)
            size += len(row[1])
            if size >= CHUNK_BYTES:
                yield packed()
                rows, size, number = [], 0, number + 1
    if rows:
        yield packed()


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, RELIABLE + 2), minlength=RELIABLE + 3)[:RELIABLE + 2]


def _ask_words(chunk: pd.DataFrame, owners: int) -> pd.DataFrame:
    own = Chunk(chunk.iloc[0])
    counts = np.bincount(own.tokens[own.trained], minlength=len(own.words))
    cuts = np.searchsorted(own.word_owner(owners), np.arange(owners + 1))
    return pd.DataFrame([(k, chunk["chunk"].iloc[0], pack(own.words[a:b]), pack(counts[a:b].astype(np.int32)))
                         for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a],
                        columns=["owner", "chunk", "keys", "counts"])


def _answer_words(asked: pd.DataFrame) -> pd.DataFrame:
    keys = [unpack(k, np.uint64) for k in asked["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(totals, place, np.concatenate([unpack(c, np.int32) for c in asked["counts"]]))
    answers = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    facts = np.concatenate([[totals.sum(), (totals > 0).sum()], _counts_of_counts(totals)])
    return pd.DataFrame({"chunk": [*asked["chunk"], -1], "kind": 0, "owner": asked["owner"].iloc[0],
                         "counts": [*map(pack, answers), pack(facts)], "seen": b"", "covered": b""})


def _word_counts(answers: pd.DataFrame) -> np.ndarray:
    words = answers[answers["kind"] == 0].sort_values("owner")
    return np.concatenate([unpack(c, np.int64) for c in words["counts"]])


def _contexts(own: Chunk, counts: np.ndarray, model: Model, owners: int, owner: int,
              first: np.ndarray) -> np.ndarray:
    """Words whose continuations a chunk asks ``owner`` about: those in ``first``, and its frequent ones."""
    frequent = np.flatnonzero(counts * owners > model.tokens)
    home = own.word_owner(owners)[frequent]
    return np.union1d(first, frequent[(owner - home) % owners < SHARES])


def _ask_pairs(chunk: pd.DataFrame, answers: pd.DataFrame, model: Model, owners: int) -> pd.DataFrame:
    own, counts = Chunk(chunk.iloc[0]), _word_counts(answers)
    seen = np.bincount(own.pair[own.trained], minlength=len(own.pairs)).astype(np.int32)
    first, second, owner, order = own.asked_pairs(counts, model, owners)
    cuts = np.searchsorted(owner[order], np.arange(owners + 1))
    rows = []
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        part = order[a:b]
        contexts = _contexts(own, counts, model, owners, k, first[part])
        if len(contexts):
            followers = np.bincount(np.searchsorted(contexts, first[part]), minlength=len(contexts))
            # 48 bits tell the words that follow one word apart.
            name = (own.words[second[part]] >> np.uint64(16))
            rows.append((k, chunk["chunk"].iloc[0], pack(own.words[contexts]), pack(followers.astype(np.int32)),
                         pack((name >> np.uint64(32)).astype(np.uint16)) , pack(name.astype(np.uint32)),
                         pack(counts[second[part]].astype(np.int32)), pack(seen[part])))
    return pd.DataFrame(rows, columns=["owner", "chunk", "contexts", "followers", "high", "low", "counts", "seen"])


def _answer_pairs(asked: pd.DataFrame, model: Model) -> pd.DataFrame:
    """Training counts of the pairs, and for each first word what its seen pairs add up to."""
    contexts = [unpack(c, np.uint64) for c in asked["contexts"]]
    distinct, context = np.unique(np.concatenate(contexts), return_inverse=True)
    followers = np.concatenate([unpack(f, np.int32) for f in asked["followers"]])
    names = (np.concatenate([unpack(h, np.uint16) for h in asked["high"]]).astype(np.uint64) << np.uint64(32)) \
        | np.concatenate([unpack(low, np.uint32) for low in asked["low"]])
    first = np.repeat(context, followers)
    keys = mix(distinct[first]) + names * constants(1, 5)[0]
    pairs, lead, place = np.unique(keys, return_index=True, return_inverse=True)
    totals = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(totals, place, np.concatenate([unpack(s, np.int32) for s in asked["seen"]]))
    chances = model.chance(np.concatenate([unpack(c, np.int32) for c in asked["counts"]])[lead])
    covered = np.bincount(first[lead], weights=chances * (totals > 0), minlength=len(distinct))
    # Pairs seen 1..RELIABLE times, for each first word: their discounts are not known yet.
    rare = (totals > 0) & (totals <= RELIABLE)
    seen = np.bincount(first[lead][rare] * RELIABLE + totals[rare] - 1,
                       minlength=len(distinct) * RELIABLE).reshape(-1, RELIABLE).astype(np.int32)
    sizes = [int(unpack(f, np.int32).sum()) for f in asked["followers"]]
    ends = np.cumsum([0, *sizes])
    at = np.cumsum([0, *map(len, contexts)])
    rows = [(chunk, 1, owner, pack(totals[place[ends[i]:ends[i + 1]]].astype(np.int32)),
             pack(seen[context[at[i]:at[i + 1]]].T), pack(covered[context[at[i]:at[i + 1]]].astype(np.float32)))
            for i, (chunk, owner) in enumerate(zip(asked["chunk"], asked["owner"]))]
    rows.append((-1, 1, asked["owner"].iloc[0], pack(_counts_of_counts(totals)), b"", b""))
    return pd.DataFrame(rows, columns=["chunk", "kind", "owner", "counts", "seen", "covered"])


def _scores(chunk: pd.DataFrame, answers: pd.DataFrame, model: Model, owners: int) -> pd.DataFrame:
    own, counts = Chunk(chunk.iloc[0]), _word_counts(answers)
    first, _, owner, order = own.asked_pairs(counts, model, owners)
    cuts = np.searchsorted(owner[order], np.arange(owners + 1))
    times = np.zeros(len(own.pairs), dtype=np.int64)
    rare, covered = np.zeros((RELIABLE, len(own.words))), np.zeros(len(own.words))
    for k, code, seen, cover in answers.loc[answers["kind"] == 1, ["owner", "counts", "seen", "covered"]].values:
        part = order[cuts[k]:cuts[k + 1]]
        contexts = _contexts(own, counts, model, owners, k, first[part])
        times[part] = unpack(code, np.int32)
        rare[:, contexts] += unpack(seen, np.int32).reshape(RELIABLE, -1)
        covered[contexts] += unpack(cover, np.float32)
    # A word whose pairs are all frequent would leave nothing for others: it
    # counts as seen once more, with an unknown continuation.
    total = np.maximum(counts, 1) + (rare.sum(0) == 0)
    r = np.arange(1, RELIABLE + 1)
    free = (((1 - model.pairs[1:]) * r) @ rare + (rare.sum(0) == 0)) / total
    backoff = np.where(counts > 0, free / np.maximum(1 - covered, 1e-12), 1.0)
    alone = model.chance(counts)
    second = own.pairs % len(own.words)
    factor = np.where(times > RELIABLE, 1.0, model.pairs[np.minimum(times, RELIABLE)])
    chance = np.where(times > 0, factor * times / total[first], backoff[first] * alone[second])
    base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
    begins = np.cumsum(own.lengths) - own.lengths
    return pd.DataFrame({
        "id": pd.array(list(chunk["ids"].iloc[0]), dtype="Int64"), "trained": chunk["trained"].iloc[0],
        "n_tokens": own.lengths, "n_known": np.add.reduceat((counts > 0)[own.tokens].astype(np.int64), begins),
        "train_tokens": model.tokens, "base_score": np.add.reduceat(base[own.tokens], begins),
        "score": np.add.reduceat(np.log10(chance)[own.pair], begins)})


def _facts(answers: DataFrame, kind: int) -> np.ndarray:
    """Totals over all owners; each gives a few numbers."""
    rows = answers.where((F.col("chunk") == -1) & (F.col("kind") == kind)).select("counts").toLocalIterator()
    return sum((unpack(bytes(row[0]), np.int64) for row in rows), np.zeros(1, dtype=np.int64))


def text_log_probability(documents: DataFrame, trained, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Score every text with a model of those for which ``trained`` (a boolean column) holds.

    Returns one row per input row: ``id_col`` (an integer id), ``trained``,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-0.1
    unigrams) and ``score``, both as log10 probabilities.  Tokens are words and
    one end for each text, so null and empty texts have one token.  Words never
    seen in training are one unknown word.  Without training texts, or for an empty table, the query still runs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = documents.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                              F.coalesce(trained, F.lit(False)).alias("trained"))
    chunks = stored(source.mapInArrow(
        _chunks, "chunk long, ids array<long>, trained array<boolean>, sizes array<int>, text binary"), "text-chunks")
    owners = max(LEAST_OWNERS, chunks.count())
    answer = "chunk long, kind int, owner int, counts binary, seen binary, covered binary"

    words = stored(
        chunks.mapInPandas(
            lambda batches: (_ask_words(batch.iloc[k:k + 1], owners) for batch in batches for k in range(len(batch))),
            "owner int, chunk long, keys binary, counts binary")
        .groupBy("owner").applyInPandas(_answer_words, answer), "word-counts")
    facts = _facts(words, 0)
    facts = facts if len(facts) > 1 else np.zeros(RELIABLE + 4, dtype=np.int64)
    model = Model(int(facts[0]), int(facts[1]), facts[2:])

    asked = chunks.groupBy("chunk").cogroup(words.where("chunk >= 0").groupBy("chunk")).applyInPandas(
        lambda chunk, answers: _ask_pairs(chunk, answers, model, owners),
        "owner int, chunk long, contexts binary, followers binary, high binary, low binary, "
        "counts binary, seen binary")
    pairs = stored(asked.groupBy("owner").applyInPandas(
        lambda part: _answer_pairs(part, model), answer), "pair-counts")
    pair_facts = _facts(pairs, 1)
    if len(pair_facts) > 1:
        model.pairs = discounts(pair_facts)

    answers = words.union(pairs).where("chunk >= 0")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        lambda chunk, answers: _scores(chunk, answers, model, owners),
        "id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double").withColumnRenamed("id", id_col)


def document_log_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of all documents under a model of nine tenths of them."""
    kept_out = held_out(F.col("doc_id"), 10, 0)
    scored = text_log_probability(table(spark, tables_dir, "documents"), ~kept_out)
    return scored.withColumn("trained", ~F.col("trained")).withColumnRenamed("trained", "held_out")
