"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the n-grams that two texts share, for every length up to
a maximum, normalized so that a text's kernel with itself is 1. N-grams are taken over lowercase
UTF-8 bytes and hashed. The model is one-vs-rest kernel ridge regression, with the solution
restricted to a few landmark texts (the Nystroem method).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm import arrays
from tillroll.llm.corpus import with_row_struct, bounded_sample

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16

_TEXTS_PER_PRODUCT = 32
_TRAINING_TASKS = 16


def ngram_presence_matrix(texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix with one row per text, marking the hashed n-grams it contains."""
    space = pa.scalar(" ", texts.type)
    data, offsets = arrays.to_ragged_bytes(
        pc.binary_join_element_wise(space, space, pc.utf8_lower(texts))
    )
    row_start = np.repeat(np.arange(len(texts)) << FEATURE_BITS, np.diff(offsets))
    # N-grams that cross a text boundary are written to an extra last element, which is discarded.
    presence = np.zeros((len(texts) << FEATURE_BITS) + 1, bool)
    hashes = np.ones(len(data), np.uint32)
    for shift in range(min(MAX_NGRAM_LENGTH, len(data))):
        hashes = (hashes[: len(data) - shift] + data[shift:]) * np.uint32(0x9E3779B1)
        flat_indices = row_start[: len(hashes)] + (
            hashes >> np.uint32(32 - FEATURE_BITS)
        )
        invalid_starts = (offsets[:, None] - np.arange(1, shift + 1)).reshape(-1)
        flat_indices[
            invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(flat_indices))]
        ] = -1
        presence[flat_indices] = True
    return presence[:-1].reshape(len(texts), 1 << FEATURE_BITS)


def normalize_rows(presence: np.ndarray) -> np.ndarray:
    """L2-normalize the rows of a presence matrix, so that their dot products give the kernel."""
    counts = np.array([max(np.count_nonzero(row), 1) for row in presence], np.float32)
    return presence * counts[:, None] ** -0.5


def _iter_feature_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for row_slice in arrays.iter_chunk_slices(
            batch["text"], row_bytes=arrays.CHUNK_BYTES // _TEXTS_PER_PRODUCT
        ):
            yield batch[row_slice], ngram_presence_matrix(batch["text"][row_slice])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the product of the landmark features and their dual coefficients, with one column per
    language. Precomputing it gives the same scores as evaluating the kernel, at a fraction of the cost.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, lang_pred, score) for every row, based only on its full text.

        The score is the predicted language's share of the positive regression outputs; ties go to the first
        language in sorted order. A text that is null or has no letters gets ``und`` and 0, as does every text
        if the model has no languages. Null or duplicate doc_ids and other columns don't affect predictions.
        """
        labels = np.array([*self.languages, UNDETERMINED])

        def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, presence in _iter_feature_batches(batches):
                outputs = (normalize_rows(presence) @ self.weights).astype(np.float64)
                has_letter = pc.match_substring_regex(chunk["text"], r"\pL").fill_null(
                    False
                )
                has_letter = has_letter.to_numpy(zero_copy_only=False)
                label_indices = np.column_stack(
                    [outputs, np.where(has_letter, -np.inf, np.inf)]
                ).argmax(axis=1)
                positive_outputs = outputs.clip(0) * has_letter[:, None]
                score = positive_outputs.max(axis=1, initial=0) / positive_outputs.sum(
                    axis=1
                ).clip(1e-12)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "lang_pred": labels[label_indices],
                        "score": score.round(4),
                    }
                )

        texts = with_row_struct(docs).select("doc_id", "text")
        return texts.mapInArrow(classify, "doc_id long, lang_pred string, score double")


def _pack_landmark_features(landmarks: DataFrame) -> np.ndarray:
    """Collect the landmarks' bit-packed presence vectors, which have a fixed size regardless of text length."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, presence in _iter_feature_batches(batches):
            yield pa.record_batch(
                {"bits": [row.tobytes() for row in np.packbits(presence, axis=1)]}
            )

    rows = landmarks.coalesce(_TRAINING_TASKS).mapInArrow(pack, "bits binary").collect()
    return np.array([np.frombuffer(bits, np.uint8) for (bits,) in sorted(rows)])


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 2000,
    landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on (text, lang) rows, using at most ``texts_per_language`` distinct texts per language.

    The ``landmarks`` are divided evenly among the languages, with at least one each. Rows with a null
    in either column are ignored, and empty input gives a model with no languages.
    """
    valid_rows = labelled.selectExpr(
        "CAST(text AS STRING)", "CAST(lang AS STRING)"
    ).dropna()
    sample = bounded_sample(valid_rows, "text", texts_per_language, per="lang")
    languages = tuple(
        sorted(lang for (lang,) in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.zeros((1 << FEATURE_BITS, 0), np.float32))
    landmark_bits = _pack_landmark_features(
        bounded_sample(sample, "text", max(landmarks // len(languages), 1), per="lang")
    )

    def accumulate_normal_equations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = normalize_rows(np.unpackbits(landmark_bits, axis=1))
        sums = np.zeros((len(landmark_bits), len(landmark_bits) + len(languages)))
        for chunk, presence in _iter_feature_batches(batches):
            kernel = (normalize_rows(presence) @ basis.T).astype(np.float64)
            one_hot_labels = np.array(chunk["lang"].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernel.T @ np.hstack([kernel, one_hot_labels])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.coalesce(_TRAINING_TASKS)
        .mapInArrow(accumulate_normal_equations, "sums binary")
        .collect()
    )
    gram, moments = np.hsplit(
        sum(np.frombuffer(sums) for (sums,) in partial_sums).reshape(
            len(landmark_bits), -1
        ),
        [len(landmark_bits)],
    )
    basis = normalize_rows(np.unpackbits(landmark_bits, axis=1))
    penalty = ridge * (basis @ basis.T + 1e-4 * np.eye(len(landmark_bits)))
    return LanguageModel(
        languages, basis.T @ np.linalg.solve(gram + penalty, moments).astype(np.float32)
    )
