"""The corpus pipeline from start to end, and rows that other rows must not drag along."""

from __future__ import annotations

import corpus_pipeline
from machinewatch.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, _spans string"
PROSE = ("the river runs past the old mill and the children watch the boats go by in the evening light while "
         "someone at the window counts the lamps along the far shore")
FLUSS = ("der Fluss fließt an der alten Mühle vorbei und die Kinder sehen den Booten im Abendlicht nach während "
         "jemand am Fenster die Lampen am anderen Ufer zählt")


def row(doc_id, text, lang=None):
    return (doc_id, text, lang, "made up", None if text is None else len(text), "s", "p")


def test_each_row_is_judged_by_its_own_text(spark):
    rows = [row(1, "same"), row(1, "only here"), row(2, "same"), row(None, "twice"), row(None, "twice"), row(3, "whole"), row(3, "whole")]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "")
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(r.text for r in kept.collect()) == ["only here", "same", "twice", "whole"]


def test_near_copies_with_shared_ids(spark):
    rows = [row(1, PROSE), row(1, FLUSS), row(2, PROSE + " again"), row(None, FLUSS + " wieder"), row(4, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert len(kept) == 3 and {(r.text or "")[:3] for r in kept} == {"the", "der", ""}


def test_language_stage_keeps_columns_of_any_name(spark):
    rows = [row(1, PROSE, "en"), row(2, FLUSS, "de"), row(3, PROSE + " again"), row(4, "123"), row(5, None)]
    kept = {r.doc_id: r for r in corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert {i: r.lang for i, r in kept.items()} == {1: "en", 2: "de", 3: "en"}
    assert all(r.score == "s" and r._spans == "p" for r in kept.values())


def test_personal_data_stage_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([row(1, "write to ann@mail.example.com today"), row(2, None)], SCHEMA)  # an invented address
    kept = {r.doc_id: r for r in corpus_pipeline.redact_personal_data(spark, docs, "").collect()}
    assert kept[1].text == "write to [EMAIL] today" and kept[1]._spans == "p" and kept[1].n_chars == 22
    assert kept[2].text is None


def test_run_packs_one_of_each_text(spark, tmp_path):
    rows = [row(i, f"{PROSE} {i % 3}{i % 3}", "en") for i in range(9)] + [row(10, FLUSS, "de"), row(10, FLUSS + "."), row(11, "42"), row(12, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r.doc_id for r in packed}) == 2 and len({r.sequence_id for r in packed}) == 1
    assert packing.MAX_TOKENS >= sum(r.length for r in packed)
