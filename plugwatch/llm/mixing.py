"""Mixing sources to target weights without sorting documents.

Each document has a fixed hash.  A source's share is taken by keeping the
documents whose hash is below a threshold, found with histograms of words by
(source, hash bucket): the bucket in which the budget runs out is divided
again, and only that bucket, until it holds a single document.  Thresholds
nest, so a larger budget always contains the smaller one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugwatch.llm.store import stored, table
from plugwatch.operators.numbering import number_in_order

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
BUCKET_BITS = 10


def source_targets(sizes: DataFrame, max_repeats: int = 3, weight_cycle: int = 3) -> DataFrame:
    """Word budget of each source: (source, source_size, target) from (source, source_size).

    Sources in code point order, null last, weigh 1, 2, ... ``weight_cycle``,
    repeating.  Together they get as many words as there are.  No source gets
    more than ``max_repeats`` times its size; what is cut is shared among the
    others by weight until all fit.
    """
    ranked = number_in_order(sizes, [F.col("source").asc_nulls_last()], "rank")
    weighed = stored(ranked.withColumn("weight", (F.col("rank") - 1) % weight_cycle + 1), "source-weights")
    cap = max_repeats * F.col("source_size")
    level, capped = 0.0, -1
    while True:
        # Sources at their cap under the present words per unit of weight.
        full = cap <= F.lit(level) * F.col("weight")
        total = weighed.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(full, cap).otherwise(0)).alias("cut"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("open"),
            F.sum(full.cast("long")).alias("capped")).first()
        if not total.open or total.capped == capped:
            break
        capped, level = total.capped, (total.words - total.cut) / total.open
    target = F.least(cap.cast("double"), F.lit(float(level)) * F.col("weight"))
    return weighed.select("source", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", max_repeats: int = 3) -> DataFrame:
    """How often each document enters the mix.

    Returns one row per input row: ``id_col``, ``size`` (words),
    ``source_size``, ``target`` (its source's budget), ``taken`` (size times
    copies), ``source`` and ``copies``.  A source whose budget exceeds its size repeats every
    document, plus part of them once more.  The words taken from a source
    differ from its target by at most half of one document (rows that repeat an
    id and text move together).  Null and empty texts have size 0.  The same
    rows always give the same mix.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), text), 64 - HASH_BITS)
    sized = stored(documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), place.alias("place")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = stored(source_targets(sizes, max_repeats).withColumn("whole", whole.cast("long")), "source-budgets")

    # rest: words still to take from the bucket that starts at `floor`.
    open_buckets = budgets.select(
        "source", F.lit(0).cast("long").alias("floor"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        width = 1 << (shift + BUCKET_BITS)
        bucket = F.shiftright(F.col("place") - F.col("floor"), shift)
        at = open_buckets.withColumnRenamed("source", "open_source")
        histogram = (sized.join(at, F.col("source").eqNullSafe(F.col("open_source"))
                                & F.col("place").between(F.col("floor"), F.col("floor") + (width - 1)))
                     .groupBy("open_source", "floor", "rest", bucket.alias("bucket"))
                     .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")))
        # At most 2^BUCKET_BITS rows for each source.
        upto = F.sum("words").over(Window.partitionBy("open_source").orderBy("bucket"))
        boundary = (histogram.withColumn("upto", upto).where("upto > rest")
                    .groupBy("open_source", "floor", "rest")
                    .agg(F.min(F.struct("bucket", "upto", "words", "n")).alias("b"))
                    .select("open_source", (F.col("floor") + F.col("b.bucket") * (1 << shift)).alias("floor"),
                            (F.col("rest") - F.col("b.upto") + F.col("b.words")).alias("rest"),
                            F.col("b.words").alias("words"), F.col("b.n").alias("n")))
        boundary = stored(boundary.withColumnRenamed("open_source", "source"), "boundary-buckets")
        open_buckets = boundary.select("source", "floor", "rest")
        if boundary.where("n > 1").isEmpty():
            break
    # The last bucket is taken as well when that comes nearer to the target.
    limit = F.col("floor") + F.when(F.col("rest") * 2 >= F.col("words"), 1 << shift).otherwise(0)
    everything = F.when(F.col("target") > F.col("whole") * F.col("source_size"), 1 << HASH_BITS).otherwise(0)
    thresholds = budgets.join(
        boundary.select(F.col("source").alias("cut_source"), limit.alias("limit")),
        F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("budget_source"), "source_size", "target", "whole",
        F.coalesce("limit", everything).alias("limit"))
    copies = F.col("whole") + (F.col("place") < F.col("limit")).cast("long")
    return (sized.join(thresholds, F.col("source").eqNullSafe(F.col("budget_source")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (copies * F.col("size")).alias("taken"), "source", copies.alias("copies")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix over all documents: words taken from each one."""
    return mix_sources(table(spark, tables_dir, "documents"))
