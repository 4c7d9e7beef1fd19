import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.llm.support import documents, read_table_rows
from tests.support import assert_same_rows, collect_tuples
from tillroll.llm import queries
from tillroll.llm.language_id import (
    fit_language_model,
    ngram_presence_matrix,
    normalize_rows,
)


def test_kernel_counts_shared_ngrams_of_every_length():
    texts = ["Banana", "bandana", "", "é"]
    padded = [f" {text.lower()} ".encode() for text in texts]
    ngram_sets = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    features = normalize_rows(ngram_presence_matrix(pa.array(texts)))
    expected = [
        len(a & b) / (len(a) * len(b)) ** 0.5 for a in ngram_sets for b in ngram_sets
    ]
    assert (features @ features.T).reshape(-1).tolist() == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.background
def test_predicts_held_out_languages_without_label_leakage(
    spark, medium_tables, tmp_path
):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    holdout_condition = crc32(col("doc_id").cast("string")) % 4 == 2
    docs.withColumn(
        "lang", when(holdout_condition, "xx").otherwise(docs.lang)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = dict(read_table_rows(medium_tables, "documents", "doc_id", "lang"))

    predictions = collect_tuples(queries.language_predictions(spark, str(tmp_path)))
    assert sorted(doc_id for doc_id, *_ in predictions) == sorted(labels)
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_held_out, *_ in predictions
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
    is_correct = [
        lang == labels[doc_id]
        for doc_id, is_held_out, lang, _ in predictions
        if is_held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


@pytest.mark.background
def test_handles_edge_case_rows(spark):
    english = "the weather is nice and the cat sleeps"
    russian = "погода хорошая и кошка спит"
    lang = when(col("doc_id") == 1, "en").when(col("doc_id") == 2, "ru")
    train_df = documents(
        spark, [(1, english), (1, english), (1, None), (2, russian), (3, "unlabelled")]
    )
    model = fit_language_model(train_df.withColumn("lang", lang))
    cases = [(None, "THE CAT", "en"), (1, "кошка " * 50_000, "ru")]
    cases += [(1, None, "und"), (2, "", "und"), (3, "1 + 2", "und")]
    predictions_df = model.predict(
        documents(spark, [(doc_id, text) for doc_id, text, _ in cases])
    )
    assert_same_rows(
        collect_tuples(predictions_df, "doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in cases],
    )


@pytest.mark.background
def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words")]).withColumn("lang", lit(None))
    assert collect_tuples(fit_language_model(docs).predict(docs)) == [(1, "und", 0.0)]
