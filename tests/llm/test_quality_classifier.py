import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import documents, generate_text, read_table_rows
from tests.support import assert_same_rows, collect_tuples
from tillroll.llm import arrays, queries
from tillroll.llm.ordinal import fit_ordinal
from tillroll.llm.quality_classifier import fit_quality_model


def test_ordinal_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((20_000, 6)) < 0.3
    weights = np.array([2, -1.5, 1, 0, 0, 0.5])
    thresholds = np.array([-1, 0.5, 2])
    levels = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=len(feature_mask))
    )
    features = np.nonzero(feature_mask)[1]
    offsets = arrays.lengths_to_offsets(feature_mask.sum(axis=1))

    model = fit_ordinal(features, offsets, levels, penalty=1e-6)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    empirical_tail_probs = [np.mean(levels >= level) for level in range(4)]
    assert model.tail_probabilities(features, offsets).mean(axis=0) == pytest.approx(
        empirical_tail_probs, abs=0.01
    )


@pytest.mark.background
def test_quality_filter_accuracy_on_held_out_documents(spark, medium_tables, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    labels_df.filter("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")

    predictions = {
        doc_id: values
        for doc_id, *values in collect_tuples(
            queries.quality_grades(spark, str(tmp_path))
        )
    }
    assert all(
        0 <= 2 * tail_prob <= grade + 1e-5 <= 2.001
        for grade, tail_prob, _ in predictions.values()
    )
    labels = read_table_rows(medium_tables, "labels", "doc_id", "quality", "toxic")
    is_correct = [
        predictions[doc_id][2] == (quality > toxic)
        for doc_id, quality, toxic in labels
        if doc_id % 4 == 0
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


@pytest.mark.background
def test_handles_edge_case_ratings_and_rows(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30) + " rubbish" * (doc_id % 2))
        for doc_id in range(60)
    ]
    grades = [(doc_id, 1 if doc_id % 2 else 5) for doc_id in range(60)] + [
        (1, 5),
        (None, 1),
        (2, None),
        (99, 3),
    ]
    ratings_df = spark.createDataFrame(grades, "doc_id long, grade int")
    model = fit_quality_model(
        documents(spark, [*rows, rows[0], (4, None)]), ratings_df, max_examples=50
    )
    assert model.grades.tolist() == [1, 5]

    good_rows = [
        (None, generate_text(70, 30)),
        (1, generate_text(71, 30_000)),
        (2, "fine"),
        (2, "fine"),
    ]
    docs = documents(
        spark,
        [
            *good_rows,
            (3, f"{generate_text(72, 30_000)} Rubbish!"),
            (4, None),
            (5, ""),
            (6, " \n"),
        ],
    )
    filtered_df = model.select(docs, min_grade=4)
    assert filtered_df.columns == docs.columns
    assert_same_rows(collect_tuples(filtered_df, "doc_id", "text"), good_rows)


@pytest.mark.background
@pytest.mark.parametrize(
    ("grade", "expected"),
    [(None, (None, None, True)), (2, (2, 1, True)), (0, (0, 0, False))],
)
def test_handles_null_or_single_class_ratings(spark, grade, expected):
    docs = documents(spark, [(1, "some words")])
    model = fit_quality_model(docs, docs.withColumn("grade", lit(grade)))
    assert collect_tuples(model.grade(docs, min_grade=2)) == [(1, *expected)]
