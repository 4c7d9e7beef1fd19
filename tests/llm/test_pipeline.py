import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_tuples
from tillroll.llm import queries
from tillroll.llm.corpus import bounded_sample
from tillroll.workspace import materialise

pytestmark = pytest.mark.background

QUERIES = [
    queries.benchmark_contamination,
    queries.language_predictions,
    queries.near_duplicates,
    queries.page_texts,
    queries.quality_grades,
    queries.rule_verdicts,
    queries.repeated_substrings,
    queries.repeated_lines,
    queries.personal_data,
    queries.packed_pieces,
    corpus_pipeline.run,
]


def test_each_stage_drops_expected_documents(spark, medium_tables):
    (_, benchmark_text), *_ = read_table_rows(
        medium_tables, "benchmark", "item_id", "text"
    )
    footer = "first line\nsecond line\nthird line"
    rows = [
        (1, f"{generate_text(1, 100)}\n{footer}"),
        (1, f"{generate_text(1, 100)}\n{footer}"),
        (2, f"{generate_text(2, 100)}\n{footer}"),
        # Synthetic toxic and spam documents.
        (3, f"{generate_text(3, 100)} stupid worthless idiot"),
        (4, generate_text(4, 100).replace(" ", "$$$ ")),
        (5, generate_text(2, 100)),
        (6, replace_random_words(generate_text(2, 100), 0, 1)),
        (7, f"{generate_text(7, 100)} {benchmark_text}"),
        (8, None),
        (9, ""),
        (None, generate_text(10, 20_000)),
    ]
    docs = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(0).cast("long")}
    )
    columns = docs.columns
    remaining_ids = {doc_id for doc_id, _ in rows}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [{3, 4, 8, 9}, {5}, {6}, {7}], strict=True
    ):
        docs, remaining_ids = (
            materialise(stage(spark, docs, medium_tables), name),
            remaining_ids - dropped_ids,
        )
        assert docs.columns == columns
        assert {
            doc_id for (doc_id,) in collect_tuples(docs, "doc_id")
        } == remaining_ids, name
    assert collect_tuples(docs.filter("doc_id = 2"), "text", "n_chars") == [
        (generate_text(2, 100), len(generate_text(2, 100)))
    ]
    assert pack(spark, docs, medium_tables).filter("start = 0").count() == 3


def test_pipeline_fills_all_sequences_except_last(spark, medium_tables):
    chunks_df = corpus_pipeline.run(spark, medium_tables)
    *full_sequences, last_sequence = collect_tuples(
        chunks_df.groupBy("sequence_id").sum("length").orderBy("sequence_id")
    )
    assert full_sequences == [
        (sequence_id, 2048) for sequence_id in range(last_sequence[0])
    ]
    packed_ids = {doc_id for (doc_id,) in collect_tuples(chunks_df, "doc_id")}
    labels = read_table_rows(medium_tables, "labels", "doc_id", "quality", "toxic")
    assert not packed_ids & {
        doc_id for doc_id, quality, toxic in labels if toxic or not quality
    }
    assert len(packed_ids) > 600


@pytest.mark.parametrize("query", QUERIES)
def test_returns_empty_result_for_empty_tables(spark, small_tables, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(
            pq.read_table(f"{small_tables}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert collect_tuples(query(spark, str(tmp_path))) == []


def test_sample_is_bounded_per_class_and_independent_of_partitioning(spark):
    docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *["copy"] * 100, *map(str, range(400))])
    )
    docs = docs.withColumn(
        "kind", when(col("doc_id") > 503, "rare").otherwise("common")
    )
    samples = [
        collect_tuples(bounded_sample(df, "text", 10, "kind"), "kind", "text")
        for df in (docs, docs.coalesce(1))
    ]
    assert_same_rows(*samples)
    assert sorted(kind for kind, _ in samples[0]) == ["common"] * 10 + ["rare"] * 3
