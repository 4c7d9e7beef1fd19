"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Labels and
benchmark data are read from the source directory. Every stage except the last preserves its input
columns, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm import queries
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.line_dedup import strip_repeated_lines
from tillroll.sources.tables import read_table
from tillroll.workspace import materialise, materialise_result


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic or low quality, and those with null or blank text."""
    return queries.train_quality_model(spark, sf_dir).select(docs, queries.GOOD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines, drop documents emptied as a result, and recompute n_chars."""
    deduped_df = strip_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest doc_id in each near-duplicate group, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a packed sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir, materialising each stage's output as Parquet for the next."""

    def run_stages() -> DataFrame:
        *filter_stages, (_, final_stage) = STAGES
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in filter_stages:
            docs = materialise(stage(spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)

    return materialise_result(spark, run_stages, "sequences")
