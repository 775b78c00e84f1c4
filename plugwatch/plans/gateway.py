"""Gateway queries: replaying logged posts and accounting for every event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plugwatch.operators import gateway as gw
from plugwatch.session import new_work_dir, written_once
from plugwatch.sources.tables import read_table


def gateway_replay_job(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Replay logged POST bodies as reading records and append them to the topic folder."""
    posts = written_once(gw.replay_posts(read_table(spark, tables_dir, "gateway_events")), "replayed-posts")
    target = topic_dir or new_work_dir(spark, "replayed-topic")
    gw.as_records(posts).write.mode("append").parquet(target)
    return posts


def gateway_skip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged gateway events counted by how the replay treats them."""
    return gw.skip_causes(read_table(spark, tables_dir, "gateway_events"))


# DuckDB statement of the skip report, used by the tests as an independent check.
GATEWAY_SKIPS_SQL = """
SELECT cause, count(*) AS n_events FROM (
  SELECT CASE WHEN http.method IS DISTINCT FROM 'POST' THEN 'not_post'
              WHEN message IS NULL OR message = '' THEN 'empty_body'
              WHEN coalesce(try(json_type(message)) = 'OBJECT', false) = false THEN 'not_json'
              WHEN list_contains(json_keys(message), 'secr') THEN 'secret_removed'
              ELSE 'ok' END AS cause
  FROM gateway_events)
GROUP BY cause"""
