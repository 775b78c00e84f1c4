"""Collocations: phrases whose words stand together far more often than apart.

Counting every run of up to four words would need a row for nearly every
position of the corpus.  The suffixes of the texts are therefore divided by
their first words, as when a suffix tree is built in parts:

1. the frequency of every two-word prefix is counted;
2. frequent prefixes are put into groups that fit a fixed memory budget;
3. for each group, tasks read the texts and build the part of the suffix tree
   under its prefixes, cut off at the fourth word or where no frequent phrase
   can follow, and return its leaves with their totals;
4. the count of a phrase is the sum of the leaves below it.

Words are represented by 64-bit hashes of language and word, so that each
language has its own counts; their texts are looked up for the final phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugwatch.llm.skew import join_with_hot_keys
from plugwatch.llm.store import stored, table
from plugwatch.llm.words import constants, mix, runs, text_blocks

LONGEST = 4
NO_LANGUAGE = "und"
# Two-word prefixes in one group (eight bytes each in every task).
GROUP_PREFIXES = 4 << 20
# Suffixes or prefixes that a task counts together.
COUNTED_AT_ONCE = 1 << 20
# Parts in which a language's best phrases are first looked for.
SHARES = 64

_BREAKS = np.zeros(256, dtype=bool)  # these end a piece of text
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[[0x20, 0x09]] = True


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(batch, first row, words, their keys, the piece number of each) for each block of texts."""
    for batch in batches:
        languages = batch.column("language").to_numpy(zero_copy_only=False).view(np.uint64)
        for begin, end, words in text_blocks(batch.column("text"), separators=_SEPARATORS):
            if not len(words.starts):
                continue
            owners = np.repeat(np.arange(begin, end), np.diff(words.bounds))
            breaks = np.cumsum(_BREAKS[words.data], dtype=np.int32)[words.starts]
            new = np.append(True, (breaks[1:] != breaks[:-1]) | (owners[1:] != owners[:-1]))
            yield batch, owners, words, mix(words.hashes ^ languages[owners]), np.cumsum(new)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, owners, words, keys, _ in _pieces(batches):
        distinct, first, counts = np.unique(keys, return_index=True, return_counts=True)
        lengths = words.ends[first] - words.starts[first]
        offsets = np.append(0, np.cumsum(lengths))
        letters = words.data[np.arange(offsets[-1]) + np.repeat(words.starts[first] - offsets[:-1], lengths)]
        letters = np.where((letters >= ord("A")) & (letters <= ord("Z")), letters + 32, letters).astype(np.uint8)
        texts = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
        yield pa.record_batch({"key": distinct.view(np.int64), "lang": batch.column("lang").take(pa.array(owners[first])),
                               "word": texts, "n": counts})


def _prefix_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        return pa.record_batch({"prefix": pairs.view(np.int64), "n": counts})

    for _, _, _, keys, piece in _pieces(batches):
        if len(keys) > 1:
            waiting.append(runs(keys, 2)[piece[1:] == piece[:-1]])
        if sum(map(len, waiting)) >= COUNTED_AT_ONCE:
            yield counted()
    if waiting:
        yield counted()


def _contains(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each of ``wanted`` is in the sorted ``values``."""
    return values[np.minimum(np.searchsorted(values, wanted), len(values) - 1)] == wanted


def _leaves(batches: Iterator[pa.RecordBatch], prefixes, group: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Leaves of the suffix subtrees under one group's prefixes: words w1 to w4 (0: cut off) and totals."""
    frequent = prefixes.value
    waiting: list[np.ndarray] = []

    def totals() -> pa.RecordBatch:
        rows = np.concatenate(waiting)
        waiting.clear()
        names = mix((rows * constants(LONGEST, 5)).sum(1))
        _, first, counts = np.unique(names, return_index=True, return_counts=True)
        columns = {f"w{k + 1}": rows[first, k].view(np.int64) for k in range(LONGEST)}
        return pa.record_batch(columns | {"n": counts})

    for _, _, _, keys, piece in _pieces(batches):
        if len(keys) < 2:
            continue
        pairs = runs(keys, 2)
        here = pairs >> np.uint64(64 - bits) == group if bits else np.ones(len(pairs), dtype=bool)
        known = _contains(frequent, pairs)
        together = piece[1:] == piece[:-1]
        # Prefixes of other groups are not known here, so they may be frequent.
        goes_on = np.append(together & (known | ~here), np.zeros(LONGEST, dtype=bool))
        at = np.flatnonzero(together & here & known)
        rows = np.zeros((len(at), LONGEST), dtype=np.uint64)
        rows[:, 0], rows[:, 1] = keys[at], keys[at + 1]
        for k in range(2, LONGEST):
            on = goes_on[at + k - 1] & (rows[:, k - 1] != 0)
            rows[on, k] = keys[at[on] + k]
        waiting.append(rows)
        if sum(map(len, waiting)) >= COUNTED_AT_ONCE:
            yield totals()
    if waiting:
        yield totals()


def _frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """(w, a): the word keys and count of each phrase of two to four words that occurs ``least`` times."""
    prefixes = stored(texts.mapInArrow(_prefix_counts, "prefix long, n long").groupBy("prefix")
                      .agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("prefix"), "frequent-prefixes")
    bits = max(0, (prefixes.count() // GROUP_PREFIXES).bit_length())
    leaves = None
    for group in range(1 << bits):
        inside = prefixes.where(F.shiftrightunsigned("prefix", 64 - bits) == group) if bits else prefixes
        keys = np.sort(inside.toArrow()["prefix"].to_numpy().view(np.uint64))
        if not len(keys):
            continue
        shared = texts.sparkSession.sparkContext.broadcast(keys)
        names = [f"w{k + 1}" for k in range(LONGEST)]
        part = stored(texts.mapInArrow(partial(_leaves, prefixes=shared, group=group, bits=bits),
                                       ", ".join(f"{w} long" for w in names) + ", n long")
                      .groupBy(*names).agg(F.sum("n").alias("n")), "suffix-leaves")
        leaves = part if leaves is None else leaves.union(part)
    if leaves is None:
        return texts.sparkSession.createDataFrame([], "w array<long>, a long")
    phrases = None
    for size in range(2, LONGEST + 1):
        words = [f"w{k + 1}" for k in range(size)]
        counts = (leaves.where(F.col(words[-1]) != 0).groupBy(*words).agg(F.sum("n").alias("a"))
                  .where(F.col("a") >= least).select(F.array(*words).alias("w"), "a"))
        phrases = counts if phrases is None else phrases.union(counts)
    return stored(phrases, "frequent-phrases")


def collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                 top: int = 2000, contained_percent: int = 80) -> DataFrame:
    """The ``top`` collocations of two to four words in each language.

    Texts are split at ``. , ; : ! ?`` and line ends, then at spaces and tabs;
    A-Z count as a-z.  A phrase that occurs ``a`` >= ``least`` times is cut
    once between its words into parts that occur ``l`` and ``r`` times; it
    scores 2,000,000 a / (l + r), rounded down, at its worst cut (the first of
    equal ones).  It is left out if a longer frequent phrase contains it in at
    least ``contained_percent`` of its occurrences.  Columns: ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in that language)
    and ``score``.  Ties go to the larger ``a``, then to the smaller phrase.

    Null texts count as empty, a null language as ``und``.  Repeated rows
    count each time; an empty table gives no rows.
    """
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"),
                             F.col(text_col).alias("text")).withColumn("language", F.xxhash64("lang"))
    words = stored(texts.mapInArrow(_word_counts, "key long, lang string, word string, n long")
                   .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= least)
    phrases = _frequent_phrases(texts, least)
    size = F.size("w")

    longer = phrases.where(size > 2).select("a", "w", F.explode(F.sequence(F.lit(2), size - 1)).alias("part_size"))
    inside = longer.select("a", F.explode(F.transform(
        F.sequence(F.lit(1), size - F.col("part_size") + 1), lambda k: F.slice("w", k, F.col("part_size")))).alias("w"))
    whole = inside.groupBy("w").agg(F.max("a").alias("longer"))
    # Counts fit 64 bits, their products may not.
    wide = "cast({} as decimal(38, 0))".format
    kept = stored(phrases.join(whole, "w", "left").where(
        f"longer is null or {wide(100)} * longer < {wide(contained_percent)} * a").select("w", "a"), "phrases-kept")

    counts = phrases.union(frequent.select(F.array("key").alias("w"), "n"))
    cuts = kept.select("w", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("w", F.lit(1), F.col("k")), "right": F.slice("w", F.col("k") + 1, size)})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = join_with_hot_keys(cuts, counts.toDF(side, count), [side])
    cuts = cuts.withColumn("score", F.expr(f"{wide(2_000_000)} * a div ({wide('l')} + r)"))
    scored = stored(cuts.groupBy("w", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
                    .select("w", "a", "cut.score", "cut.l", "cut.r"), "scored-phrases")

    spelled = join_with_hot_keys(scored.select("w", F.posexplode("w").alias("place", "key")),
                                 frequent.select("key", "lang", "word"), ["key"])
    spelled = spelled.groupBy("w").agg(F.first("lang").alias("lang"), F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "word"))), lambda p: p["word"]), " ").alias("phrase"))
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    share = F.pmod(F.xxhash64("w"), F.lit(SHARES))
    ranked = scored.join(spelled, "w")
    for part in (["lang", share], ["lang"]):  # the second window sees at most SHARES times the rows returned
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in the documents."""
    return collocations(table(spark, tables_dir, "documents"))
