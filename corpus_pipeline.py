"""From raw documents to a training mix.

Each stage takes (spark, docs, tables_dir), reads all of ``docs`` and returns
what it keeps, with the columns of ``docs``; the last one adds how often each
document enters the mix.  ``run`` applies the stages to the ``documents``
table, writing each result as Parquet for the next.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.llm.benchmark_leaks import benchmark_passages
from plugwatch.llm.line_spread import remove_spread_lines
from plugwatch.llm.mixing import mix_sources
from plugwatch.llm.near_dedup import near_duplicates
from plugwatch.llm.store import BROADCAST_ROWS, stored, table
from plugwatch.llm.toxicity import toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in ``rejected`` (doc_id); rows without an id stay."""
    rejected = stored(rejected.select("doc_id").distinct(), "rejected-documents")
    if rejected.count() <= BROADCAST_ROWS:
        rejected = F.broadcast(rejected)
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, taught by all labels, does not call toxic."""
    scored = toxicity(docs, table(spark, tables_dir, "labels"))
    return _without(docs, scored.where("predicted = 1"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that several sites share.

    A shared line stays in the first document that has it.  A document that
    consists of such lines alone is found whole in others and goes.
    """
    clean = remove_spread_lines(docs)
    changed = F.col("removed_lines") > 0
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return clean.where(~changed | (F.trim(F.regexp_replace("text", r"\s+", " ")) != "")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Shingles have two words, since a few changed words spoil most longer ones.
    """
    return _without(docs, near_duplicates(docs, shingle_words=2).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, benchmark_passages(docs, table(spark, tables_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that enter the mix, each row once, with the number of its ``copies``.

    Rows with equal ids and texts are drawn alike; rows without an id take part.
    """
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")), "source")
    drawn = mix_sources(docs.withColumn("_row", key), "_row").where("copies > 0").groupBy("_row").agg(F.max("copies").alias("copies"))
    return docs.drop("copies").withColumn("_row", key).join(drawn, "_row").drop("_row")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` table under ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
