"""Stages of the corpus pipeline on rows without an id and with repeated ids. All texts here are made up."""

import os

import numpy as np
import pytest

import corpus_pipeline

RNG = np.random.default_rng(8)
PROSE = [" ".join("".join(RNG.choice(list("abcdefgh"), 5)) for _ in range(60)) for _ in range(4)]


@pytest.fixture
def stage(spark, scratch_dir):
    """Runs a stage on rows (doc_id, text) stored in several files; returns what is left."""
    def run(name, rows):
        spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
        folder = os.path.join(scratch_dir, "rows")
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(folder)
        left = dict(corpus_pipeline.STAGES)[name](spark, spark.read.parquet(folder), scratch_dir)
        assert left.columns == ["doc_id", "text"]
        return sorted(((r.doc_id, r.text) for r in left.collect()), key=str)

    return run


def test_rules_reject_rows_not_ids(stage):
    good = [(None, PROSE[0]), (7, PROSE[1]), (8, PROSE[2])]
    assert stage("quality_rules", [*good, (None, "too short"), (7, "short too"), (9, None)]) == sorted(good, key=str)


def test_one_row_of_each_group_of_copies_stays(stage):
    rows = [(5, PROSE[0]), (5, PROSE[0]), (3, PROSE[0] + " end"), (None, PROSE[0]),
            (None, PROSE[1]), (None, PROSE[1]), (5, PROSE[2]), (None, PROSE[3])]
    assert stage("near_duplicates", rows) == sorted(
        [(3, PROSE[0] + " end"), (None, PROSE[1]), (5, PROSE[2]), (None, PROSE[3])], key=str)
