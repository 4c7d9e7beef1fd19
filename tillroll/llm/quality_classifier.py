"""Document quality classification using ordinal regression on hashed text features.

The features are a text's distinct lowercase words, plus binned ratios of uppercase letters, digits, symbols
and repeated bigrams. A single weight vector and ordered thresholds give the probability of each grade.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit

from tillroll.llm import arrays
from tillroll.llm.corpus import with_row_struct, bounded_sample
from tillroll.llm.expressions import NON_WHITESPACE_PATTERN, text_or_empty
from tillroll.llm.ordinal import OrdinalFit, fit_ordinal

# Each ratio produces one indicator feature for every bin edge it meets or exceeds.
_RATIO_BIN_EDGES = np.array(
    [0.005, 0.01, 0.02, 0.04, 0.08, 0.16, 0.3, 0.45, 0.6, 0.75, 0.9]
)
_PROSE_PUNCTUATION = b".,;:'\"()-?"


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 32-bit feature hashes as a ragged array of (values, offsets)."""
    data, offsets = arrays.to_ragged_bytes(texts)
    lower = arrays.ascii_lower(data)
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    is_word_byte = is_digit | (lower >= ord("a")) & (lower <= ord("z")) | (data >= 0x80)
    is_symbol = ~(is_word_byte | arrays.is_space(data))
    for punctuation_byte in _PROSE_PUNCTUATION:
        is_symbol &= data != punctuation_byte
    word_hashes, word_offsets = arrays.token_hashes(lower, offsets, is_word_byte)

    def compute_byte_ratio(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.diff(
            offsets
        ).clip(1)

    n_bigrams = (np.diff(word_offsets) - 1).clip(0)
    bigram_starts = arrays.ranges(word_offsets[:-1], n_bigrams)
    _, distinct_offsets = arrays.distinct_per_row(
        word_hashes[bigram_starts] * np.uint64(3) + word_hashes[bigram_starts + 1],
        arrays.lengths_to_offsets(n_bigrams),
    )
    repetition_ratio = (n_bigrams - np.diff(distinct_offsets)) / n_bigrams.clip(1)
    ratios = np.stack(
        [
            *map(
                compute_byte_ratio, (arrays.is_ascii_upper(data), is_digit, is_symbol)
            ),
            repetition_ratio,
        ],
        axis=1,
    )
    row_ids, bin_ids = np.nonzero(
        (ratios[:, :, None] >= _RATIO_BIN_EDGES).reshape(len(texts), -1)
    )
    features = np.insert(
        word_hashes, word_offsets[row_ids + 1], arrays.mix64(bin_ids)
    ).astype(np.int32)
    return arrays.distinct_per_row(
        features, word_offsets + np.searchsorted(row_ids, np.arange(len(word_offsets)))
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal regression and the grades seen in training, in ascending order."""

    grades: np.ndarray
    fit: OrdinalFit

    def _judgement(self, text: Column, min_grade: float) -> Column:
        """Predict (expected_grade, tail_probability) for a text, where the latter is P(grade >= ``min_grade``)."""
        schema = "struct<expected_grade: double, tail_probability: double>"
        if not len(self.grades):
            return lit(None).cast(schema)

        @arrow_udf(schema)
        def predict(texts: pa.Array) -> pa.Array:
            tail_probs = [
                self.fit.tail_probabilities(*text_features(texts[rows]))
                for rows in arrays.iter_chunk_slices(texts)
            ]
            grade_probs = -np.diff(np.concatenate(tail_probs), append=0)
            scores = [
                (grade_probs @ values).round(6)
                for values in (self.grades, self.grades >= min_grade)
            ]
            return pa.StructArray.from_arrays(
                scores, ["expected_grade", "tail_probability"]
            )

        return predict(text)

    def _judged(
        self, docs: DataFrame, min_grade: float, min_probability: float
    ) -> DataFrame:
        meets_threshold = coalesce(
            col("judgement.tail_probability") >= min_probability, lit(True)
        )
        return (
            with_row_struct(docs)
            .withColumn("judgement", self._judgement(col("text"), min_grade))
            .withColumn(
                "kept", meets_threshold & text_or_empty().rlike(NON_WHITESPACE_PATTERN)
            )
        )

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Return (doc_id, expected_grade, tail_probability, kept), scoring each row independently on its full text.

        A row is kept if P(grade >= ``min_grade``) is at least ``min_probability``. Null or blank text is never
        kept. A model trained on no ratings returns null scores and keeps all other rows. Null or duplicate
        doc_ids and extra columns do not affect scoring, and empty input returns no rows.
        """
        return self._judged(docs, min_grade, min_probability).select(
            "doc_id", "judgement.*", "kept"
        )

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that ``grade`` marks as kept, preserving all input columns."""
        return (
            self._judged(docs, min_grade, min_probability)
            .filter("kept")
            .select("row.*")
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 8000,
    l1_strength: float = 0.03,
) -> QualityModel:
    """Train on at most ``max_examples`` documents labelled in ``ratings`` (doc_id, grade); higher grades are better.

    The L1 penalty is ``l1_strength`` divided by the square root of the number of examples. Null ids, grades and
    texts are ignored. Multiple ratings for a document are deduplicated to the lowest grade.
    """

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            features = arrays.to_binary_column(*text_features(chunk["text"]))
            yield chunk.select(["doc_id", "grade"]).append_column("features", features)

    texts = with_row_struct(docs).select("doc_id", "text")
    labels = ratings.select(
        col("doc_id").cast("long"), col("grade").cast("double")
    ).dropna()
    labels = (
        labels.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(texts, "doc_id", "left_semi")
    )
    examples = (
        texts.dropna()
        .join(broadcast(bounded_sample(labels, "doc_id", max_examples)), "doc_id")
        .mapInArrow(featurise, "doc_id long, grade double, features binary")
        .groupBy("doc_id", "grade")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    grades, grade_indices = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    data, offsets = arrays.to_ragged_bytes(examples["features"])
    penalty = l1_strength / max(len(grade_indices), 1) ** 0.5
    return QualityModel(
        grades, fit_ordinal(data.view(np.int32), offsets // 4, grade_indices, penalty)
    )
