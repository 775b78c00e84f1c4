"""Benchmark passages inside documents.

Every run of words as long as a benchmark item gets a 64-bit SimHash, unless
it shares no shingle with any item and so could not be confirmed.  Both
sides' fingerprints are cut into four 16-bit blocks.  Two fingerprints that
differ in at most RADIUS = 11 bits have a block that differs in at most two,
so looking up each block in a table of the items' blocks with up to two bits
flipped finds every pair within the radius.  What is found is compared on the
words themselves: the share of the item's weighted shingles that the passage
contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.llm.store import table
from plugwatch.llm.words import runs, text_blocks

RADIUS = 11
BLOCKS = 4
# Runs of words whose bit sums are held at a time; with the longest item they
# must stay below 2^16.
STEP = 8192
# With no more items of a length, a run is compared with all of them; with more,
# only with those that its blocks name.
FEW = 64
# Benchmark text sent to the executors at once; a larger benchmark is searched
# in several passes over the documents.
ITEM_BYTES = 16 << 20


def bit_sums(words: np.ndarray, longest: int) -> np.ndarray:
    """Row i: for each of 64 bits, in how many of the first i words' hashes it is set.

    Sums may wrap, but differences over ``longest`` words stay right.
    """
    sums = np.zeros((len(words) + 1, 64), dtype=np.uint16)
    sums[1:] = np.unpackbits(words.view(np.uint8)).reshape(-1, 64)
    lanes = sums.view(np.uint64)  # four sums are added at a time; none reaches 2^16 in a step
    np.cumsum(lanes, axis=0, out=lanes)
    return sums.astype(np.uint8) if longest < 256 else sums


def fingerprints(sums: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """SimHash of the runs of ``length`` words at ``starts``: bit i is set in most of their words' hashes."""
    return np.packbits((sums[starts + length] - sums[starts]) > length // 2).view(np.uint64)


class ShingleSet:
    """Shingles of one size, with a table of their low bits that rules out most others at once."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.mask = np.uint64((1 << max(16, len(self.values).bit_length() + 4)) - 1)
        self.low = np.zeros(int(self.mask) + 1, dtype=bool)
        self.low[self.values & self.mask] = True

    def counts(self, shingles: np.ndarray) -> np.ndarray:
        """Element i: how many of the first i shingles are in the set."""
        found = self.low[shingles & self.mask]
        maybe = np.flatnonzero(found)
        found[maybe] = np.isin(shingles[maybe], self.values)
        return np.concatenate([[0], np.cumsum(found)])


class ItemIndex:
    """Benchmark items grouped by length, with their block tables."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int):
        self.size = shingle_words
        self.items: list[tuple[int, np.ndarray, np.ndarray]] = []
        lengths: dict[int, list[int]] = {}
        texts = pa.array([text for _, text in items], pa.string())
        all_words = [words.hashes[a:b] for _, _, words in text_blocks(texts)
                     for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        seen: dict[int, int] = {}
        for (item_id, _), words in zip(items, all_words):
            if len(words):
                own = np.unique(runs(words, min(self.size, len(words))))
                for shingle in own.tolist():
                    seen[shingle] = seen.get(shingle, 0) + 1
                lengths.setdefault(len(words), []).append(len(self.items))
                self.items.append((item_id, words, own))
        # A phrase that many items share says little about any of them.
        self.weights = [np.array([1 / seen[s] for s in own.tolist()]) for _, _, own in self.items]
        self.lengths = {length: self._blocks(length, members) for length, members in lengths.items()}
        self.shingles = {
            size: ShingleSet(np.concatenate([own for _, words, own in self.items if min(self.size, len(words)) == size]))
            for size in {min(self.size, length) for length in lengths}}

    def _blocks(self, length: int, members: list[int]):
        prints = np.array([fingerprints(bit_sums(self.items[m][1], length), length, np.array([0]))[0]
                           for m in members])
        if len(members) <= FEW:
            return prints, np.array(members), []
        flips = [0] + [1 << i for i in range(16)] + [(1 << i) | (1 << j) for i, j in combinations(range(16), 2)]
        flips = np.array(flips, dtype=np.uint16)
        tables = []
        for block in prints.view(np.uint16).reshape(-1, BLOCKS).T:
            values = (block[:, None] ^ flips).ravel()
            order = np.argsort(values, kind="stable")
            begins = np.searchsorted(values[order], np.arange(65537))
            tables.append((np.diff(begins) > 0, begins, order // len(flips)))
        return prints, np.array(members), tables

    def near(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(length, starts, items, distances) of the runs of words within the radius of an item."""
        longest = max(self.lengths, default=0)
        step = max(STEP, longest)
        for begin in range(0, len(words) if longest else 0, step):
            part = np.ascontiguousarray(words[begin:begin + step + longest - 1])
            shared = {size: known.counts(runs(part, size)) for size, known in self.shingles.items() if size <= len(part)}
            if not any(counts[-1] for counts in shared.values()):
                continue
            sums = bit_sums(part, longest)
            for length, (prints, members, tables) in self.lengths.items():
                if len(part) < length:
                    continue
                size = min(self.size, length)
                counts, inside = shared[size], length - size + 1
                ends = counts[inside:inside + step]
                place = np.flatnonzero(ends > counts[:len(ends)])
                if not len(place):
                    continue
                found = fingerprints(sums, length, place)
                if len(members) <= FEW:
                    start, item = np.tile(np.arange(len(place)), len(members)), np.repeat(np.arange(len(members)), len(place))
                    distance = np.bitwise_count(found ^ prints[:, None]).ravel()
                else:
                    starts, items = [], []
                    blocks = found.view(np.uint16).reshape(-1, BLOCKS).T.astype(np.intp)
                    for value, (_, begins, owners) in zip(blocks, tables):
                        first, count = begins[value], begins[value + 1] - begins[value]
                        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                        starts.append(np.repeat(np.arange(len(place)), count))
                        items.append(owners[np.repeat(first, count) + nth])
                    start, item = np.concatenate(starts), np.concatenate(items)
                    distance = np.bitwise_count(found[start] ^ prints[item])
                close = distance <= RADIUS
                if close.any():
                    yield length, place[start[close]] + begin, members[item[close]], distance[close]

    def share(self, item: int, passage: np.ndarray) -> float:
        """Share of the item's shingle weight that ``passage`` contains."""
        _, words, own = self.items[item]
        size = min(self.size, len(words))
        if len(passage) < size:
            return 0.0
        weight = self.weights[item]
        return float(weight[np.isin(own, runs(passage, size))].sum() / weight.sum())


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for begin, _, text in text_blocks(batch.column("text")):
            words = text.hashes
            document = np.repeat(np.arange(len(text.bounds) - 1), np.diff(text.bounds))
            for length, start, item, distance in index.near(words):
                inside = document[start] == document[start + length - 1]
                start, item, distance = start[inside], item[inside], distance[inside]
                # Overlapping runs near one item are one passage: its closest run is compared.
                order = np.lexsort((distance, start // length, item))
                start, item, distance = start[order], item[order], distance[order]
                place = start // length
                lead = np.ones(len(start), dtype=bool)
                lead[1:] = (item[1:] != item[:-1]) | (place[1:] != place[:-1])
                for s, i, d in zip(start[lead].tolist(), item[lead].tolist(), distance[lead].tolist()):
                    low, high = text.bounds[document[s]], text.bounds[document[s] + 1]
                    n = len(index.items[i][1])
                    margin = n // 8 + 1
                    share = index.share(i, words[max(low, s - margin):min(high, s + n + margin)])
                    if share >= least:
                        rows.append(begin + int(document[s]))
                        found.append((index.items[i][0], int(s - low), n, int(d), share))
        item, start, n, distance, share = zip(*found) if found else ([],) * 5
        yield pa.record_batch({
            "id": batch.column("id").take(pa.array(rows, pa.int64())),
            "item_id": pa.array(item, pa.int64()), "start_word": pa.array(start, pa.int64()),
            "n_words": pa.array(n, pa.int64()), "distance": pa.array(distance, pa.int64()),
            "similarity": pa.array(share, pa.float64())})


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", shingle_words: int = 5,
                       least_similarity: float = 0.8) -> DataFrame:
    """Documents that contain a benchmark item (``item_id``, ``text``), whole or nearly so.

    One row per document and item: ``id_col`` (an integer id), ``item_id``,
    ``start_word`` and ``n_words`` of its best passage, the fingerprints'
    ``distance`` and the ``similarity``.  Items and texts that are null or
    have no words match nothing.  An item shorter than a shingle counts as
    one shingle.  No rows come back when nothing matches.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // ITEM_BYTES) or 1
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = ("id long, item_id long, start_word long, n_words long, distance long, similarity double")
    found = None
    for k in range(passes):
        items = (benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
                 .where("text is not null and item_id is not null")
                 .select(F.col("item_id").cast("long"), "text").collect())
        index = ItemIndex([tuple(item) for item in items], shingle_words)
        part = texts.mapInArrow(lambda batches, index=index: _search(batches, index, least_similarity), schema)
        found = part if found is None else found.union(part)
    best = F.max(F.struct("similarity", (-F.col("distance")).alias("closeness"),
                          (-F.col("start_word")).alias("lead"), "n_words"))
    return (found.groupBy("id", "item_id").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), "item_id", (-F.col("best.lead")).alias("start_word"),
                    "best.n_words", (-F.col("best.closeness")).alias("distance"), "best.similarity"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    return benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
