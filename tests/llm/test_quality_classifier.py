from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from grantlens.llm.ordinal_regression import SparseRows, fit_ordinal
from grantlens.llm.quality_classifier import fit_grader, grade_documents
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_clashing_columns,
)

RATING_SCHEMA = "doc_id long, grade int"


def test_ordinal_regression_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20_000, 3))
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.5, 0.2, 2.5])
    levels = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    rows, features = np.indices(values.shape).reshape(2, -1)

    model = fit_ordinal(
        SparseRows(len(values), rows, features, values.ravel()),
        np.array([1, 2, 4, 5])[levels],
        0.0,
    )
    assert model.grades.tolist() == [1, 2, 4, 5]
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_predicts_grades_of_held_out_documents(spark):
    # Synthetic ratings: the grade decreases as the share of the filler word increases.
    rows = [
        (doc_id, generate_text(100, doc_id) + " filler" * (3 - doc_id % 4))
        for doc_id in range(240)
    ]
    dirty_ratings = [(0, 3), (1, None), (None, 0), (777, 0)]
    ratings = spark.createDataFrame(
        [(doc_id, doc_id % 4) for doc_id in range(200)] + dirty_ratings, RATING_SCHEMA
    )
    docs = with_clashing_columns(documents(spark, rows + make_edge_case_rows()))

    graded = grade_documents(
        docs, fit_grader(docs, ratings, max_examples=160), min_grade=2
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in graded) == sort_rows(
        rows + make_edge_case_rows()
    )
    assert all(
        0 <= row.expected_grade <= 3 and row.grading == "extra" for row in graded
    )
    assert all(row.kept == (row.tail_probability >= 0.5) for row in graded)
    held_out = [row for row in graded if row.doc_id in range(200, 240)]
    assert np.mean([row.likely_grade == row.doc_id % 4 for row in held_out]) >= 0.9
    assert (
        np.mean([abs(row.expected_grade - row.doc_id % 4) for row in held_out]) < 0.25
    )


def test_single_class_training_set_predicts_constant_grade(spark):
    docs = documents(spark, make_edge_case_rows())
    model = fit_grader(
        docs, spark.createDataFrame([(9001, 4), (9009, 4), (9010, 4)], RATING_SCHEMA)
    )
    assert {
        row[-4:] for row in grade_documents(docs, model, min_grade=5).collect()
    } == {(4.0, 4, 0.0, False)}


def test_warns_and_keeps_all_documents_ungraded_without_ratings(spark, caplog):
    empty_docs = documents(spark, [])
    model = fit_grader(empty_docs, spark.createDataFrame([(1, 1)], RATING_SCHEMA))
    assert grade_documents(empty_docs, model, min_grade=1).collect() == []

    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    graded = grade_documents(
        docs, fit_grader(docs, spark.createDataFrame([], RATING_SCHEMA)), min_grade=1
    )
    predictions = graded.select(
        "expected_grade", "likely_grade", "tail_probability", "kept"
    ).collect()
    assert predictions == [(None, None, None, True)] * len(make_edge_case_rows())
    assert "No document has a rating" in caplog.text
