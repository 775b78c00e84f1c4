"""Exact duplicates by exchanging compressed fingerprints instead of texts.

1. Every document gets the SHA-256 of its normalised text and a short
   fingerprint cut from it.  The documents of one input partition form a block.
2. Each block sorts its fingerprints, cuts them by owner (an equal share of
   the fingerprint range) and sends each owner one Golomb-Rice coded list.
3. An owner merges its lists, finds fingerprints held by several blocks and
   answers each block with a bitmap over the list it sent.
4. Only texts behind a marked fingerprint are shuffled and compared byte by
   byte, after each task has combined its own equal texts into one row.

Fingerprints have ten bits more than the row count needs, so about one
unique text in a thousand is compared in vain and none is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.llm.store import BROADCAST_ROWS, stored, table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Fingerprints that one owner merges at a time: a few dozen MB of working memory.
ROWS_PER_OWNER = 500_000
LEAST_OWNERS = 16


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Golomb-Rice code of a sorted array of distinct unsigned numbers: (bits of a remainder, code)."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    bits = max(0, int(np.log2(max(1.0, float(gaps.mean()) if len(gaps) else 1.0))))
    quotients = (gaps >> np.uint64(bits)).astype(np.int64)
    stops = np.cumsum(quotients + 1) - 1  # unary part: a one ends each quotient
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, dtype=np.uint8)
    unary[stops] = 1
    places = np.arange(bits, dtype=np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return bits, np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(code: bytes, bits: int, count: int) -> np.ndarray:
    """The ``count`` numbers that ``golomb_encode`` was given."""
    if not count:
        return np.zeros(0, dtype=np.uint64)
    raw = np.frombuffer(code, dtype=np.uint8)
    rest_bytes = (bits * count + 7) // 8
    unary = np.unpackbits(raw[:len(raw) - rest_bytes])
    quotients = np.diff(np.flatnonzero(unary)[:count], prepend=-1) - 1
    rest = np.unpackbits(raw[len(raw) - rest_bytes:])[:bits * count].reshape(count, bits)
    gaps = quotients.astype(np.uint64) << np.uint64(bits)
    for place in range(bits):
        gaps += rest[:, place].astype(np.uint64) << np.uint64(place)
    return np.cumsum(gaps, dtype=np.uint64)


def _cuts(fingerprints: np.ndarray, bits: int, owners: int) -> np.ndarray:
    """Where each owner's share of a sorted list begins and ends."""
    limits = [(k << bits) // owners for k in range(1, owners)]
    return np.r_[0, np.searchsorted(fingerprints, np.array(limits, dtype=np.uint64)), len(fingerprints)]


def _send(block: pd.DataFrame, bits: int, owners: int) -> pd.DataFrame:
    own = np.unique(block["fingerprint"].to_numpy().astype(np.uint64))
    cuts = _cuts(own, bits, owners)
    lists = []
    for owner, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        if end > begin:
            floor = np.uint64((owner << bits) // owners)
            lists.append((owner, int(block["block"].iloc[0]), int(end - begin),
                          *golomb_encode(own[begin:end] - floor)))
    return pd.DataFrame(lists, columns=["owner", "block", "n", "rest_bits", "code"])


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    decoded = [golomb_decode(code, bits, n)
               for code, bits, n in zip(lists["code"], lists["rest_bits"], lists["n"])]
    merged = np.sort(np.concatenate(decoded))
    shared = np.unique(merged[1:][merged[1:] == merged[:-1]])
    bitmaps = [np.packbits(np.isin(own, shared, assume_unique=True)).tobytes() for own in decoded]
    return pd.DataFrame({"block": lists["block"], "owner": lists["owner"], "bitmap": bitmaps})


def _suspects(block: pd.DataFrame, answers: pd.DataFrame, bits: int, owners: int) -> pd.DataFrame:
    prints = block["fingerprint"].to_numpy().astype(np.uint64)
    own, counts = np.unique(prints, return_counts=True)
    marked = counts > 1
    cuts = _cuts(own, bits, owners)
    for owner, bitmap in zip(answers["owner"], answers["bitmap"]):
        begin, end = cuts[owner], cuts[owner + 1]
        marked[begin:end] |= np.unpackbits(
            np.frombuffer(bitmap, dtype=np.uint8))[:end - begin].astype(bool)
    return block.loc[np.isin(prints, own[marked]), ["sha"]].drop_duplicates()


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal once every run of white space is one space.

    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest id of
    the group), ``group_size`` (rows in the group), ``kept`` and ``text_sha256``.
    A null text counts as empty; empty texts form one group.  A null id is
    never preferred to another id.  Rows that repeat an id and text share its
    verdict.  Other columns are ignored; an empty table gives an empty result.
    """
    normal = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    texts = documents.select(F.col(id_col).alias("id"), normal.alias("normal"))
    sha = F.unhex(F.sha2("normal", 256))
    digests = stored(texts.select("id", sha.alias("sha"), F.spark_partition_id().alias("block")),
                     "text-digests")
    rows = digests.count()
    owners = max(LEAST_OWNERS, -(-rows // ROWS_PER_OWNER))
    bits = min(62, max(1, rows).bit_length() + 10)
    head = F.conv(F.substring(F.hex("sha"), 1, 16), 16, 2)
    prints = digests.select("block", "sha", F.conv(
        F.substring(F.lpad(head, 64, "0"), 1, bits), 2, 10).cast("long").alias("fingerprint"))

    lists = prints.groupBy("block").applyInPandas(
        lambda block: _send(block, bits, owners),
        "owner int, block int, n int, rest_bits int, code binary")
    answers = lists.groupBy("owner").applyInPandas(_answer, "block int, owner int, bitmap binary")
    suspects = stored(
        prints.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
            lambda block, answers: _suspects(block, answers, bits, owners), "sha binary").distinct(), "suspect-texts")

    if suspects.count() <= BROADCAST_ROWS:
        suspects = F.broadcast(suspects)
    groups = stored(
        texts.withColumn("sha", sha).join(suspects, "sha", "left_semi")
        .groupBy("sha", "normal").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .drop("normal"), "equal-texts")
    if groups.count() <= BROADCAST_ROWS:
        groups = F.broadcast(groups)
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return (digests.join(groups, "sha", "left")
            .select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, one row per document."""
    return exact_duplicates(table(spark, tables_dir, "documents"))
