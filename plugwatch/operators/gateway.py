"""Replaying the gateway's logged HTTP posts as broker records.

While the broker was down the gateway kept each request it received.  A
POST with a body becomes one record: a JSON object body is forwarded with
every key except the shared secret ``secr``, which goes from nested objects
too (other values keep their spelling); any other
body is forwarded as ``{"message": <text>, "tags": ["_jsonparsefailure"]}``.
Envelope fields (receive time, version, url, http, user agent, host) never
enter the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugwatch.functions.json_text import name_pattern, without_member

SECRET_KEY = "secr"
PARSE_FAILURE_TAG = "_jsonparsefailure"


def _method() -> Column:
    return F.col("http.method")


def _is_post() -> Column:
    return F.coalesce(_method() == F.lit("POST"), F.lit(False))


def _has_body() -> Column:
    return F.col("message").isNotNull() & (F.col("message") != F.lit(""))


def _object(text: Column) -> Column:
    """The members of a text that is one whole JSON object, else null."""
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,variant>>",
                        {"allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, found[0])


def replay_payload(message: Column) -> Column:
    """The forwarded record text of one request body."""
    parsed = _object(message)
    tagged = F.to_json(F.struct(message.alias("message"),
                                F.array(F.lit(PARSE_FAILURE_TAG)).alias("tags")))
    return (F.when(parsed.isNull(), tagged)
            .when(message.rlike(name_pattern(SECRET_KEY)), without_member(message, SECRET_KEY))
            .otherwise(message))


def replay_posts(events: DataFrame) -> DataFrame:
    """One record per logged POST with a body, exact repeats included."""
    posts = events.filter(_is_post() & _has_body())
    return posts.select("received_at", replay_payload(F.col("message")).alias("payload"))


def as_records(posts: DataFrame) -> DataFrame:
    """Replayed posts shaped like broker records (no partition or offset)."""
    return posts.select(
        F.lit(None).cast("int").alias("broker_partition"),
        F.lit(None).cast("bigint").alias("record_offset"),
        F.col("received_at").alias("broker_ts"),
        F.col("payload").cast("binary").alias("payload"))


def replayed_records(events: DataFrame) -> DataFrame:
    """Broker records of the logged events."""
    return as_records(replay_posts(events))


def skip_causes(events: DataFrame) -> DataFrame:
    """How the replay treats each logged event, counted per cause."""
    parsed = _object(F.col("message"))
    cause = (F.when(~_is_post(), F.lit("not_post"))
             .when(~_has_body(), F.lit("empty_body"))
             .when(parsed.isNull(), F.lit("not_json"))
             .when(F.map_contains_key(parsed, F.lit(SECRET_KEY)), F.lit("secret_removed"))
             .otherwise(F.lit("ok")))
    return events.groupBy(cause.alias("cause")).agg(F.count(F.lit(1)).alias("n_events"))
