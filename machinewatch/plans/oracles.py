"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can
state exactly, over the input tables registered as views under their names.

The tests run each statement next to its Spark query and compare the rows.
Shared fragments (line cleaning, token rules, record parsing) are composed
into one top-level constant per query.
"""

from __future__ import annotations

# Plain decimal number, as the readers accept it.
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _ok(expr: str) -> str:
    return f"coalesce(regexp_matches(trim({expr}), {_NUM}), false)"


def _capture_rows(layout: str, header: int, sep: str, cols: dict[str, int]) -> str:
    """Numbered sample rows of one capture layout."""
    toks = ", ".join(f"trim(f[{i + 1}]) AS t_{name}" for name, i in cols.items())
    ok = " AND ".join(_ok(f"t_{name}") for name in cols)
    vals = ", ".join(f"CASE WHEN ok THEN CAST(t_{name} AS DOUBLE) END AS {name}" for name in cols)
    return f"""
WITH l AS (
  SELECT DISTINCT l.capture_id, l.line_no, regexp_replace(l.line, '\\r$', '') AS line
  FROM capture_lines l JOIN capture_files f ON f.capture_id = l.capture_id
  WHERE f.layout = '{layout}' AND l.line_no >= {header}
), n AS (
  SELECT capture_id, line_no,
         row_number() OVER (PARTITION BY capture_id ORDER BY line_no) - 1 AS sample_idx,
         string_split(line, {sep}) AS f
  FROM l WHERE line <> ''
), t AS (
  SELECT capture_id, sample_idx, line_no, {toks} FROM n
), v AS (
  SELECT *, ({ok}) AS ok FROM t
), rows AS (
  SELECT capture_id, CAST(sample_idx AS BIGINT) AS sample_idx, line_no, {vals}, ok AS valid FROM v
)"""


_MOTOR = _capture_rows("motor", 1, "chr(9)", {"vibration": 1, "outdoor_temp": 2, "indoor_temp": 3})
_PRESS = _capture_rows("press", 1, "chr(9)", {"pvdf1": 1, "pvdf2": 2, "pvdf3": 3})
_SCOPE = _capture_rows("interleaved", 4, "','",
                       {"pvdf1": 1, "pvdf2": 3, "pvdf3": 5, "pvdf4": 7, "pvdf5": 9})
_SINGLE = _capture_rows("single", 0, "','", {"value": 1})


def _records(set_name: str, width: int, labeled: bool = True) -> str:
    """Valid records of one set: file_path, line_no, label, samples."""
    label = "CAST(vals[1] AS INTEGER)" if labeled else "CAST(NULL AS INTEGER)"
    samples = "vals[2:]" if labeled else "vals"
    label_ok = "vals[1] = floor(vals[1])" if labeled else "true"
    return f"""
WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS line
  FROM record_lines WHERE contains(file_path, 'datasets/{set_name}/')
), c AS (
  SELECT file_path, line_no, line,
         CASE WHEN contains(line, chr(9)) THEN chr(9) ELSE ',' END AS d
  FROM l WHERE line <> ''
), b AS (
  SELECT file_path, line_no,
         string_split(CASE WHEN suffix(line, d) THEN left(line, length(line) - 1) ELSE line END, d) AS f
  FROM c
), p AS (
  SELECT file_path, line_no, f,
         len(f) = {width}
         AND len(list_filter(f, lambda x: NOT {_ok('x')})) = 0 AS ok
  FROM b
), q AS (
  SELECT file_path, line_no, list_transform(f, lambda x: CAST(trim(x) AS DOUBLE)) AS vals FROM p WHERE ok
), recs AS (
  SELECT file_path, line_no, {label} AS label, {samples} AS samples FROM q WHERE {label_ok}
)"""


LIST_CAPTURES_SQL = """
SELECT capture_id, machine_id, layout, class_dir, label, label IS NOT NULL AS accepted,
       count(*) OVER (PARTITION BY layout, class_dir) AS files_in_class
FROM (
  SELECT *, CAST(CASE
    WHEN layout = 'motor' THEN CASE class_dir WHEN 'normal' THEN 0 WHEN 'one_bolt' THEN 1
                                              WHEN 'two_bolts' THEN 2 WHEN 'rag' THEN 3 END
    WHEN layout IN ('press', 'interleaved', 'single') THEN
      CASE class_dir WHEN 'stop' THEN 0 WHEN 'punch' THEN 1 WHEN 'empty_punch' THEN 2 END
  END AS INTEGER) AS label
  FROM capture_files
)"""

READ_MOTOR_CAPTURE_SQL = _MOTOR + """
SELECT capture_id, sample_idx, line_no, vibration, outdoor_temp, indoor_temp, valid FROM rows"""

READ_PRESS_CAPTURE_SQL = _PRESS + """
SELECT capture_id, sample_idx, line_no, pvdf1, pvdf2, pvdf3, valid FROM rows"""

READ_INTERLEAVED_CAPTURE_SQL = _SCOPE + """
SELECT capture_id, sample_idx, pvdf1, pvdf2, pvdf3, pvdf4, pvdf5, valid FROM rows"""

READ_SINGLE_CHANNEL_CAPTURE_SQL = _SINGLE + """
SELECT capture_id, sample_idx, value, valid FROM rows"""

TIME_AXIS_SQL = _SINGLE + """
SELECT capture_id, sample_idx,
       CASE WHEN n <= 1 THEN 0.0 ELSE sample_idx * 17.06 / (n - 1) END AS t_s, value
FROM (SELECT *, count(*) OVER (PARTITION BY capture_id) AS n FROM rows)"""

FRAME_TUMBLING_SQL = _MOTOR + """
SELECT capture_id, frame_idx, samples FROM (
  SELECT capture_id, CAST(sample_idx // 1651 AS BIGINT) AS frame_idx,
         list(vibration ORDER BY sample_idx) AS samples, count(*) AS n, count_if(valid) AS nv
  FROM rows WHERE sample_idx < 3 * 1651 GROUP BY ALL
) WHERE n = 1651 AND nv = 1651"""

FRAME_HOPPING_SQL = _MOTOR + """
SELECT capture_id, frame_idx, samples FROM (
  SELECT capture_id, CAST(sample_idx // 1651 AS BIGINT) AS frame_idx,
         list(vibration ORDER BY sample_idx) AS samples, count(*) AS n, count_if(valid) AS nv
  FROM rows WHERE sample_idx % 1651 < 824 GROUP BY ALL
) WHERE n = 824 AND nv = 824"""

FRAME_MULTICHANNEL_SQL = _PRESS + """
SELECT capture_id, frame_idx, p1 AS pvdf1, p2 AS pvdf2, p3 AS pvdf3 FROM (
  SELECT capture_id, CAST(sample_idx // 10000 AS BIGINT) AS frame_idx,
         list(pvdf1 ORDER BY sample_idx) AS p1, list(pvdf2 ORDER BY sample_idx) AS p2,
         list(pvdf3 ORDER BY sample_idx) AS p3, count(*) AS n, count_if(valid) AS nv
  FROM rows GROUP BY ALL
) WHERE n = 10000 AND nv = 10000"""

CAPTURE_QUALITY_REPORT_SQL = """
WITH motor AS (""" + _MOTOR + """
  SELECT capture_id, sample_idx, valid FROM rows
), press AS (""" + _PRESS + """
  SELECT capture_id, sample_idx, valid FROM rows
), scope AS (""" + _SCOPE + """
  SELECT capture_id, sample_idx, valid FROM rows
), single AS (""" + _SINGLE + """
  SELECT capture_id, sample_idx, valid FROM rows
), allrows AS (
  SELECT 'motor' AS layout, * FROM motor UNION ALL SELECT 'press', * FROM press
  UNION ALL SELECT 'interleaved', * FROM scope UNION ALL SELECT 'single', * FROM single
), counts AS (
  SELECT capture_id, layout, count(*) AS data_lines, count_if(NOT valid) AS invalid_lines FROM allrows GROUP BY ALL
), frames AS (
  SELECT capture_id, count(*) AS complete_frames FROM (
    SELECT capture_id, sample_idx // CASE layout WHEN 'motor' THEN 1651 ELSE 10000 END AS fr, count_if(valid) AS nv,
           max(CASE layout WHEN 'motor' THEN 1651 ELSE 10000 END) AS len
    FROM allrows WHERE layout IN ('motor', 'press') GROUP BY ALL
  ) WHERE nv = len GROUP BY ALL
)
SELECT f.capture_id, f.layout,
       CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(c.invalid_lines, 0) AS BIGINT) AS invalid_lines,
       CAST(CASE f.layout WHEN 'motor' THEN 1651 WHEN 'press' THEN 10000 END AS INTEGER) AS frame_length,
       CAST(CASE WHEN f.layout IN ('motor', 'press') THEN coalesce(fr.complete_frames, 0) END AS BIGINT)
         AS complete_frames
FROM capture_files f
LEFT JOIN counts c ON c.capture_id = f.capture_id AND c.layout = f.layout
LEFT JOIN frames fr ON fr.capture_id = f.capture_id"""

SPLIT_BY_CAPTURE_SQL = """
WITH listed AS (""" + LIST_CAPTURES_SQL + """
), acc AS (
  SELECT capture_id, label,
         row_number() OVER (PARTITION BY label ORDER BY capture_id) - 1 AS r,
         count(*) OVER (PARTITION BY label) AS n
  FROM listed WHERE layout = 'motor' AND accepted
)
SELECT capture_id, label, CASE WHEN r < floor(n * 3 / 4) THEN 'train' ELSE 'test' END AS split FROM acc"""

READ_LABELED_RECORDS_SQL = _records("motor_1s", 829) + """
SELECT file_path, line_no, label, samples FROM recs"""

READ_UNLABELED_RECORDS_SQL = _records("unlabelled", 1653, labeled=False) + """
SELECT file_path, line_no, samples FROM recs"""

READ_FEATURE_TABLE_SQL = """
SELECT [value1, value2, value3] AS features, label FROM feature_rows
WHERE value1 IS NOT NULL AND value2 IS NOT NULL AND value3 IS NOT NULL AND label IS NOT NULL"""

DECODE_LABELS_SQL = _records("motor_1s", 829) + """
SELECT file_path, line_no, label,
       CASE label WHEN 0 THEN 'Normal' WHEN 1 THEN 'OneBolt' WHEN 2 THEN 'TwoBolt' WHEN 3 THEN 'rag' END AS state
FROM recs"""

CLASS_COUNTS_SQL = _records("motor_1s", 829) + """
SELECT label, count(*) AS n_rows, sum(count(*)) OVER () AS total,
       count(*) / sum(count(*)) OVER () AS share
FROM recs GROUP BY label"""

SPLIT_RECORD_SQL = _records("motor_1s", 829) + """
SELECT file_path, line_no, label, samples[1:826] AS vibration, samples[827] AS outdoor_temp,
       samples[828] AS indoor_temp
FROM recs"""

ASSEMBLE_FEATURES_SQL = _records("press_pvdf2", 825) + """
SELECT file_path, line_no, label, samples AS features FROM recs"""

INTERLEAVE_CLASSES_SQL = _records("motor_1s", 829) + """
SELECT CAST((rk - 800) * 2 + CASE WHEN label = 0 THEN 0 ELSE 1 END AS BIGINT) AS position,
       file_path, line_no, label
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY file_path, line_no) - 1 AS rk
      FROM recs WHERE label IN (0, 3))
WHERE rk >= 800 AND rk < 1000"""

TIME_FEATURES_SQL = _records("motor_bin", 1654) + """
, x AS (
  SELECT file_path, line_no, label, unnest(samples) AS v,
         list_sum(samples) / len(samples) AS mean FROM recs
), m AS (
  SELECT file_path, line_no, label, max(v) AS mx, min(v) AS mn,
         sum((v - mean) ^ 2) / count(*) AS m2, sum((v - mean) ^ 3) / count(*) AS m3,
         sum((v - mean) ^ 4) / count(*) AS m4
  FROM x GROUP BY ALL
)
SELECT file_path, line_no, label, mx AS max, mn AS min,
       CASE WHEN mx = mn THEN 0.0 ELSE sqrt(m2) END AS rms,
       CASE WHEN mx <> mn THEN mx / sqrt(m2) END AS crest,
       CASE WHEN mx <> mn THEN m3 / (sqrt(m2) ^ 3) END AS skewness,
       CASE WHEN mx <> mn THEN m4 / (m2 * m2) END AS kurtosis
FROM m"""

LOOKUP_MESSAGES_SQL = """
WITH req AS (
  SELECT DISTINCT ON (request_id) request_id, machine_kind, machine_id, method,
         CASE WHEN regexp_full_match(trim(second_text), '[0-9]+') THEN TRY_CAST(trim(second_text) AS BIGINT) END
           AS second
  FROM diagnosis_requests
), msg AS (
  SELECT machine_kind, machine_id, second, arg_min(msg_id, (seq, msg_id)) AS msg_id,
         arg_min(payload, (seq, msg_id)) AS payload
  FROM sensor_messages GROUP BY ALL
)
SELECT r.request_id, r.machine_kind, r.machine_id, r.second, r.method, m.msg_id, m.payload
FROM req r LEFT JOIN msg m
  ON m.machine_kind = r.machine_kind AND m.machine_id = r.machine_id AND m.second = r.second"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {
        "list_captures": LIST_CAPTURES_SQL,
        "read_motor_capture": READ_MOTOR_CAPTURE_SQL,
        "read_press_capture": READ_PRESS_CAPTURE_SQL,
        "read_interleaved_capture": READ_INTERLEAVED_CAPTURE_SQL,
        "read_single_channel_capture": READ_SINGLE_CHANNEL_CAPTURE_SQL,
        "time_axis": TIME_AXIS_SQL,
        "frame_tumbling": FRAME_TUMBLING_SQL,
        "frame_hopping": FRAME_HOPPING_SQL,
        "frame_multichannel": FRAME_MULTICHANNEL_SQL,
        "capture_quality_report": CAPTURE_QUALITY_REPORT_SQL,
        "split_by_capture": SPLIT_BY_CAPTURE_SQL,
        "read_labeled_records": READ_LABELED_RECORDS_SQL,
        "read_unlabeled_records": READ_UNLABELED_RECORDS_SQL,
        "read_feature_table": READ_FEATURE_TABLE_SQL,
        "decode_labels": DECODE_LABELS_SQL,
        "class_counts": CLASS_COUNTS_SQL,
        "split_record": SPLIT_RECORD_SQL,
        "assemble_features": ASSEMBLE_FEATURES_SQL,
        "interleave_classes": INTERLEAVE_CLASSES_SQL,
        "time_features": TIME_FEATURES_SQL,
        "lookup_messages": LOOKUP_MESSAGES_SQL,
    }
