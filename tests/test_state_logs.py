"""State-log lines: which count, how they are typed, the skip report and the CSV export."""

from __future__ import annotations

import json

from plugwatch.operators import state_logs as sl
from plugwatch.schemas import STATE_LOG_LINES

GOOD = {"timestamp": "2025-10-13T05:33:46.508Z", "nome_zona": "Cucina", "elettrodomestico": "TV",
        "potenza_istantanea": 2.5, "probability_percentages": 72.98, "state": "Idle", "role": "svago"}


def _lines(spark):
    # made-up log lines for the test, including a blank, a truncated and a non-object line
    no_zone = {k: v for k, v in GOOD.items() if k not in ("nome_zona", "role")}
    rows = [
        ("20251012230000", "part-00000-a.json", 1, json.dumps(GOOD)),
        ("20251012230000", "part-00000-a.json", 2, ""),
        ("20251012230000", "part-00000-a.json", 3, "   "),
        ("20251012230000", "part-00000-a.json", 4, json.dumps(GOOD)[:40]),
        ("20251012230000", "part-00000-a.json", 5, json.dumps(no_zone)),
        ("20251012230000", "z.json", 1, json.dumps(GOOD)),
        ("20251012230000/_temporary/0", "part-00001-b.json", 1, json.dumps({**GOOD, "extra": 1})),
        ("20251019105237", "part-00000-c.json", 1, "[1, 2]"),
        ("20251019105237", "part-00000-c.json", 2, json.dumps(GOOD)),
    ]
    return spark.createDataFrame(rows, STATE_LOG_LINES)


def test_only_object_lines_of_part_files_count(spark):
    rows = sl.parse_state_log_lines(_lines(spark)).orderBy("run_id", "file_name", "line_no").collect()
    assert [(r.run_id, r.line_no) for r in rows] == [
        ("20251012230000", 1), ("20251012230000", 5), ("20251012230000/_temporary/0", 1),
        ("20251019105237", 2)]
    missing = rows[1]
    assert (missing.zone_name, missing.role, missing.appliance, missing.state) == (None, None, "TV", "Idle")
    assert rows[0].power_w == 2.5 and rows[0].confidence_pct == 72.98


def test_skip_report_adds_up(spark):
    report = {r.run_id: r for r in sl.skip_report(_lines(spark)).collect()}
    top = report["20251012230000"]
    assert (top.n_lines, top.n_read, top.n_stray, top.n_blank, top.n_broken) == (6, 2, 1, 2, 1)
    other = report["20251019105237"]
    assert (other.n_read, other.n_broken) == (1, 1)
    for r in report.values():
        assert r.n_read + r.n_stray + r.n_blank + r.n_broken == r.n_lines


def test_csv_export_keeps_nulls_in_their_columns(spark, scratch):
    rows = sl.parse_state_log_lines(_lines(spark))
    sl.export_state_csv(rows, f"{scratch}/out.csv", single_file=True)
    import glob
    [part] = glob.glob(f"{scratch}/out.csv/part-*.csv")
    lines = open(part, encoding="utf-8").read().splitlines()
    assert lines[0] == ",".join(sl.EXPORT_COLUMNS)
    assert len(lines) == 5
    cells = [line.split(",") for line in lines[1:]]
    assert all(len(c) == 7 for c in cells)
    blank_zone = [c for c in cells if c[1] == ""]
    assert len(blank_zone) == 1 and blank_zone[0][6] == "" and blank_zone[0][2] == "TV"


def test_log_files_round_trip(spark, scratch):
    rows = sl.parse_state_log_lines(_lines(spark))
    sl.write_state_log(rows, f"{scratch}/logs/20251020000000/batch-000001")
    with open(f"{scratch}/logs/z.json", "w", encoding="utf-8") as stray:
        stray.write(json.dumps(GOOD))
    back = sl.read_state_log_files(spark, f"{scratch}/logs")
    assert back.count() == rows.count()
    assert sorted(((r.ts, r.zone_name, r.power_w) for r in back.collect()), key=str) == \
        sorted(((r.ts, r.zone_name, r.power_w) for r in rows.collect()), key=str)
