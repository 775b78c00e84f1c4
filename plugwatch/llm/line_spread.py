"""Removal of lines that several sites share.

A line's spread is the number of distinct sites that carry it.  One
HyperLogLog sketch per line hash is built where the lines are read and merged
by the aggregation, so a line on every page of the corpus costs one small
sketch per task.  Only lines whose estimate lies near the threshold are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.llm.store import BROADCAST_ROWS, stored, table

# Sketches of 2^11 registers: a standard error of 2.3 %.
SKETCH_BITS = 11
# Estimates this share (at least one site) from the threshold are counted exactly.
EXACT_BAND = 0.1


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def spread_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 site_col: str = "source", least_sites: int = 2, least_words: int = 3) -> DataFrame:
    """Lines found on at least ``least_sites`` distinct sites: (line_key, first_id).

    ``first_id`` is the smallest document id that has the line.  Lines of
    fewer than ``least_words`` words are too common to tell anything and are
    left out.  Null sites count as no site, null ids and texts as absent.
    """
    line = F.explode(F.split(text_col, "\n")).alias("line")
    lines = (documents.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"), line)
             .where(F.trim("line").rlike(r"\S+(\s+\S+){%d}" % (least_words - 1)))
             .select("id", "site", _line_key(F.col("line")).alias("line_key")))
    spread = stored(
        lines.groupBy("line_key").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
            F.min("id").alias("first_id"), F.min("site").alias("low"), F.max("site").alias("high"))
        .where(F.col("sites") >= least_sites - max(1.0, EXACT_BAND * least_sites))
        .where(F.lit(least_sites < 2) | (F.col("low") < F.col("high"))).drop("low", "high"), "line-spread")
    band = max(1.0, EXACT_BAND * least_sites)
    near = spread.where(F.col("sites") <= least_sites + band)
    wanted = near.select("line_key")
    if near.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    exact = (lines.join(wanted, "line_key", "left_semi").where("site is not null")
             .groupBy("line_key", "site").agg(F.min("id").alias("id"))
             .groupBy("line_key").agg(F.count(F.lit(1)).alias("sites"))
             .where(F.col("sites") >= least_sites).select("line_key"))
    return stored(near.join(exact, "line_key", "left_semi").select("line_key", "first_id").union(
        spread.where(F.col("sites") > least_sites + band).select("line_key", "first_id")),
        "shared-lines")


def remove_spread_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        site_col: str = "source", least_sites: int = 2,
                        least_words: int = 3) -> DataFrame:
    """``documents`` with cross-site lines left only in the first document that has them.

    Returns every row with its columns, a rewritten ``text_col`` and
    ``removed_lines`` (long; replaces a column of that name).  A text that
    loses nothing is returned unchanged, null and empty texts included.  Rows
    with a null id are never changed; rows that repeat an id are treated alike.
    """
    shared = spread_lines(documents, id_col, text_col, site_col, least_sites, least_words)
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    found = (documents.select(F.col(id_col).alias("id"), F.explode(F.array_distinct(
                 F.transform(F.split(text_col, "\n"), _line_key))).alias("line_key"))
             .join(shared, "line_key").where("id <> first_id")
             .groupBy("id").agg(F.collect_list("line_key").alias("_shared_keys"))
             .withColumnRenamed("id", "_shared_id"))
    lines = F.split(F.col(text_col), "\n")
    left = F.filter(lines, lambda line: ~F.array_contains("_shared_keys", _line_key(line)))
    lost = F.col("_shared_keys").isNotNull()
    return (documents.drop("removed_lines")
            .join(found, F.col(id_col) == F.col("_shared_id"), "left")
            .withColumn("removed_lines", F.when(lost, F.size(lines) - F.size(left))
                        .otherwise(0).cast("long"))
            .withColumn(text_col, F.when(lost, F.array_join(left, "\n")).otherwise(F.col(text_col)))
            .drop("_shared_id", "_shared_keys"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents after cross-site boilerplate removal, with the lines each one lost."""
    return remove_spread_lines(table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
