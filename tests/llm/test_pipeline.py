"""The pipeline on made-up documents and on a small table."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import data_dir

PROSE = "The miller of the old town walked down to the river every morning before the first boats came in with fish and salt"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, repeats string, secrets string"


def rows_of(spark, texts: list) -> list[tuple]:
    return spark.createDataFrame([(i, t, None, "s", 5, "k", "r", "x") for i, t in texts], SCHEMA)


def test_stages_on_odd_rows(spark):
    other = "Nobody in the village had seen the ferry since the great storm of last year took away the bridge and both mills"
    texts = [(1, PROSE), (1, PROSE), (2, PROSE + " again"), (None, other), (3, None), (4, ""), (5, "short"),
             (6, f"{other}, they say\nYour password=abcd1234efgh is here, do write it down")]  # a made-up password
    docs = rows_of(spark, texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert after.columns == docs.columns and {(r.kept, r.repeats, r.secrets) for r in after.collect()} == {("k", "r", "x")}, name
        docs = after
    left = {r.doc_id: r for r in docs.collect()}
    assert left.keys() == {1, None, 6} and docs.count() == 3
    assert "<assign>" in left[6].text and left[6].n_chars == len(left[6].text)
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == left.keys()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_table(spark, stage):
    assert stage(spark, rows_of(spark, []), "").count() == 0


def test_whole_run(spark):
    folder = data_dir("sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    found = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert len(good & found) > 0.7 * len(good)
