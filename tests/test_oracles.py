"""Each query with reference SQL gives the same rows as DuckDB running it,
on the regular tables and on the copy with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from machinewatch.plans import captures as cap
from machinewatch.plans import records as rec
from machinewatch.plans import serving as sv
from machinewatch.plans.oracles import oracle_queries
from tests.compare import duck, duck_rows, spark_rows

QUERIES = {
    "list_captures": cap.list_captures,
    "read_motor_capture": cap.read_motor_capture,
    "read_press_capture": cap.read_press_capture,
    "read_interleaved_capture": cap.read_interleaved_capture,
    "read_single_channel_capture": cap.read_single_channel_capture,
    "time_axis": cap.time_axis,
    "frame_tumbling": cap.frame_tumbling,
    "frame_hopping": cap.frame_hopping,
    "frame_multichannel": cap.frame_multichannel,
    "capture_quality_report": lambda s, d: cap.capture_quality_report(s, d, write=False),
    "split_by_capture": cap.split_by_capture,
    "read_labeled_records": rec.read_labeled_records,
    "read_unlabeled_records": rec.read_unlabeled_records,
    "read_feature_table": rec.read_feature_table,
    "decode_labels": rec.decode_labels,
    "class_counts": rec.class_counts,
    "split_record": rec.split_record,
    "assemble_features": rec.assemble_features,
    "interleave_classes": rec.interleave_classes,
    "time_features": rec.time_features,
    "lookup_messages": sv.lookup_messages,
}


def test_every_oracle_has_a_query():
    assert set(oracle_queries()) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = QUERIES[name](spark, data_dir)
    expected = duck_rows(duck(data_dir), oracle_queries()[name], df.columns)
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
