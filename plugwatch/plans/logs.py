"""State-log queries: typed rows, the merged CSV export and the skip report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plugwatch.operators import state_logs as sl
from plugwatch.plans import sql_views as _v
from plugwatch.session import new_work_dir
from plugwatch.sources.tables import read_table


def read_state_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed state rows of every counted log line, duplicates kept."""
    return sl.parse_state_log_lines(read_table(spark, tables_dir, "state_log_lines"))


def state_log_skip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run folder: lines read and lines skipped by kind."""
    return sl.skip_report(read_table(spark, tables_dir, "state_log_lines"))


def state_log_export_job(spark: SparkSession, tables_dir: str, single_file: bool = False,
                         out_dir: str | None = None) -> DataFrame:
    """Write every counted log line as seven-column header CSV (one file on request); return its rows."""
    rows = sl.export_columns(read_state_logs(spark, tables_dir))
    target = out_dir or new_work_dir(spark, "state-export") + "/states.csv"
    sl.export_state_csv(read_state_logs(spark, tables_dir), target, single_file)
    return rows


# DuckDB statements of the same queries, used by the tests as an independent check.

STATE_LOG_ROWS_SQL = _v.with_views(_v.LOG_ROWS_CTE) + "SELECT * FROM log_rows"

STATE_LOG_EXPORT_SQL = _v.with_views(_v.LOG_ROWS_CTE) + """
SELECT ts AS timestamp, zone_name AS nome_zona, appliance AS elettrodomestico,
       power_w AS potenza_istantanea, confidence_pct AS probability_percentages, state, role
FROM log_rows"""

STATE_LOG_SKIPS_SQL = f"""
SELECT run_id, count(*) AS n_lines,
  count(*) FILTER (WHERE is_log AND NOT blank AND is_obj) AS n_read,
  count(*) FILTER (WHERE NOT is_log) AS n_stray,
  count(*) FILTER (WHERE is_log AND blank) AS n_blank,
  count(*) FILTER (WHERE is_log AND NOT blank AND NOT is_obj) AS n_broken
FROM (SELECT run_id, coalesce(regexp_matches(file_name, '^part-.*\\.json$'), false) AS is_log,
             coalesce(regexp_matches(line, '{sl.BLANK_LINE}'), true) AS blank,
             coalesce(try(json_type(line)) = 'OBJECT', false) AS is_obj
      FROM state_log_lines)
GROUP BY run_id"""
