"""The scoring job's JSON Lines logs: reading, auditing and exporting them.

A line counts when its file is a ``part-*.json`` file (at any folder depth)
and its text is a JSON object; stray files, blank lines and broken lines
are skipped, and the skip report counts each kind per run folder.  Fields
are taken by key name, so a record that omits a null field keeps every
other value in its own column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plugwatch.functions.json_text import as_elements
from plugwatch.functions.timestamps import parse_iso_instant
from plugwatch.schemas import STATE_LOG_RECORD
from plugwatch.sources.csv_text import CSV_WRITE

LOG_FILE_PATTERN = r"^part-.*\.json\z"
LOG_FILE_GLOB = "part-*.json"

# Wire names of the seven state-log fields, in export order.
EXPORT_COLUMNS = ["timestamp", "nome_zona", "elettrodomestico", "potenza_istantanea",
                  "probability_percentages", "state", "role"]

STATE_COLUMNS = ["ts", "zone_name", "appliance", "power_w", "confidence_pct", "state", "role"]


def is_log_file(file_name: Column) -> Column:
    return F.coalesce(file_name.rlike(LOG_FILE_PATTERN), F.lit(False))


# A blank line: empty or only space, tab, line feed, vertical tab, form feed, carriage return.
BLANK_LINE = r"^[ \t\n\x0B\f\r]*$"


def is_blank(line: Column) -> Column:
    return F.coalesce(line.rlike(BLANK_LINE), F.lit(True))


def is_json_object(line: Column) -> Column:
    """Whether the whole text is one JSON object."""
    found = as_elements(line, T.StructType([STATE_LOG_RECORD[0]]))
    objects = F.aggregate(found, F.lit(0), lambda n, x: n + F.when(x.isNull(), 2).otherwise(1))
    return F.coalesce(objects == 1, F.lit(False))


def _typed_fields(record: Column) -> list[Column]:
    return [
        parse_iso_instant(record["timestamp"]).alias("ts"),
        record["nome_zona"].alias("zone_name"),
        record["elettrodomestico"].alias("appliance"),
        record["potenza_istantanea"].try_cast("double").alias("power_w"),
        record["probability_percentages"].try_cast("double").alias("confidence_pct"),
        record["state"].alias("state"),
        record["role"].alias("role"),
    ]


def parse_state_log_lines(lines: DataFrame) -> DataFrame:
    """Typed state rows of the counted lines, duplicates kept."""
    counted = lines.filter(is_log_file(F.col("file_name")) & is_json_object(F.col("line")))
    record = F.from_json(F.col("line"), STATE_LOG_RECORD)
    return counted.select("run_id", "file_name", "line_no", record.alias("_r")) \
        .select("run_id", "file_name", "line_no", *_typed_fields(F.col("_r")))


def read_state_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed state rows straight from a log folder tree, at any depth.

    Blank lines are skipped by the JSON Lines reader, broken lines are
    dropped, and only ``part-*.json`` files are read.
    """
    raw = (spark.read.schema(STATE_LOG_RECORD)
           .option("recursiveFileLookup", True)
           .option("pathGlobFilter", LOG_FILE_GLOB)
           .option("mode", "DROPMALFORMED")
           .option("ignoreCorruptFiles", True)
           .json(root))
    path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(path, r"([^/]+)$", 1).alias("file_name"),
        path.alias("file_path"),
        *_typed_fields(F.struct(*[F.col(c) for c in STATE_LOG_RECORD.fieldNames()])))


def skip_report(lines: DataFrame) -> DataFrame:
    """Per run folder: lines read and lines skipped as stray, blank or broken."""
    log_file = is_log_file(F.col("file_name"))
    blank = log_file & is_blank(F.col("line"))
    broken = log_file & ~is_blank(F.col("line")) & ~is_json_object(F.col("line"))
    counted = log_file & ~is_blank(F.col("line")) & is_json_object(F.col("line"))

    def n(flag: Column) -> Column:
        return F.sum(F.when(flag, 1).otherwise(0)).cast("bigint")

    return lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_lines"), n(counted).alias("n_read"), n(~log_file).alias("n_stray"),
        n(blank).alias("n_blank"), n(broken).alias("n_broken"))


def export_columns(states: DataFrame) -> DataFrame:
    """State rows under the seven wire names, in export order."""
    return states.select(
        F.col("ts").alias("timestamp"), F.col("zone_name").alias("nome_zona"),
        F.col("appliance").alias("elettrodomestico"), F.col("power_w").alias("potenza_istantanea"),
        F.col("confidence_pct").alias("probability_percentages"), "state", "role")


def export_state_csv(states: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the seven columns as header CSV; one file only on request."""
    out = export_columns(states)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("errorifexists").options(**CSV_WRITE)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def write_state_log(states: DataFrame, folder: str) -> None:
    """Write state rows as JSON Lines under the wire names (nulls omitted)."""
    (export_columns(states).write.mode("overwrite")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").json(folder))
