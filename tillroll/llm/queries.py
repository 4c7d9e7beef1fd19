"""Queries that run each corpus operator on a full table from a source directory, using production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.html_examples import generate_labelled_blocks
from tillroll.llm.html_extraction import extract_main_text, fit_block_classifier
from tillroll.llm.jaccard_join import near_duplicate_groups
from tillroll.llm.language_id import fit_language_model
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.packing import pack
from tillroll.llm.pii import sort_spans_by_kind, fit_pii_model
from tillroll.llm.pii_examples import generate_annotated_examples
from tillroll.llm.pii_patterns import BASE_MATCHERS
from tillroll.llm.quality_classifier import QualityModel, fit_quality_model
from tillroll.llm.quality_rules import apply_rules, plan_cascade
from tillroll.llm.suffix_dedup import remove_repeated_substrings
from tillroll.sources.tables import read_table

# Quality grades for labelled documents, from worst to best.
TOXIC, JUNK, GOOD = range(3)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def load_sql_statement(name: str) -> str:
    """Load ``<name>.sql``, the DuckDB reference implementation of the query with that name."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and highest-containment item."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    top_match = get("leaks", 0)
    return contamination.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        coalesce(top_match["containment"], lit(0.0)).alias("containment"),
        top_match["item_id"].alias("item_id"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(
        read_table(spark, sf_dir, "pages"),
        fit_block_classifier(generate_labelled_blocks(spark)),
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def train_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the quality classifier on a source directory's labels, ignoring those that don't determine a grade."""
    toxic, quality = col("toxic"), col("quality")
    grade = (
        when(toxic == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when((toxic == 0) & (quality == 1), GOOD)
    )
    ratings = read_table(spark, sf_dir, "labels").select("doc_id", grade.alias("grade"))
    return fit_quality_model(read_table(spark, sf_dir, "documents"), ratings)


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade and whether its probability of being ``GOOD`` is at least 0.5."""
    return train_quality_model(spark, sf_dir).grade(
        read_table(spark, sf_dir, "documents"), GOOD
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes the heuristic quality rules."""
    docs = read_table(spark, sf_dir, "documents")
    # Drop failed_rule because it depends on measured timings; the pass/fail result is deterministic.
    return apply_rules(docs, plan_cascade(docs)).drop("failed_rule")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarise the result for each document."""
    return remove_repeated_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the number of lines removed."""
    return remove_repeated_lines(read_table(spark, sf_dir, "documents"))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        sort_spans_by_kind(spans),
        lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return array_join(formatted, ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the PII in each document: per-kind counts and a digest of the base spans, plus a list of all spans."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    redacted = fit_pii_model(generate_annotated_examples(spark)).redact(
        read_table(spark, sf_dir, "documents")
    )
    return redacted.select(
        "doc_id",
        *(count_spans(matcher.kind) for matcher in BASE_MATCHERS),
        sha2(_format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences, one row per chunk. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack(docs, tokenizer_path, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )
