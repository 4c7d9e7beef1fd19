"""Batch tokenization that encodes each distinct word once where the tokenizer allows it."""

import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm import arrays

# Words are deduplicated within chunks of this many bytes of text.
VOCABULARY_BYTES = 1 << 24

_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_PROBE_TEXT = "The  quick,\tQUICK fox's\n\nnaïve Straße... costs 12.50€!\r\n é ΟΔΟΣ 漢字 (fox); Été?"


class Encoder:
    """Encodes text like ``Tokenizer.encode`` with ``add_special_tokens=False``.

    Word-by-word encoding is several times faster, and is correct for tokenizers that drop whitespace and
    split letters from punctuation. A probe text checks for this; other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokens = {letter: self._pre_tokens(letter) for letter in _LATIN_LETTERS}
        self._spelling = {
            ord(letter): pieces[0]
            for letter, pieces in pre_tokens.items()
            if len(pieces) == 1
        }
        self._plain_word = re.compile(
            f"([{''.join(map(chr, self._spelling))}]+)([{re.escape(_TRAILING_PUNCTUATION)}]*)"
        )
        ids, _ = next(self._encode_by_word(pa.array([_PROBE_TEXT])))
        self.by_word = ids.tolist() == self._ids(_PROBE_TEXT)

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: list[str]) -> Iterator[Iterable[int]]:
        """Yield each word's token ids. A word of Latin letters is one pre-token, so it skips the slow preprocessing."""
        tokenize = self.tokenizer.model.tokenize
        encode_letters = cache(
            lambda normalized: tuple([token.id for token in tokenize(normalized)])
        )
        encode_punctuation = cache(lambda punctuation: tuple(self._ids(punctuation)))
        for word in words:
            match = self._plain_word.fullmatch(word)
            yield (
                encode_letters(match[1].translate(self._spelling))
                + encode_punctuation(match[2])
                if match
                else self._ids(word)
            )

    def _encode_by_word(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.flatten())
        word_offsets = word_lists.offsets.to_numpy()
        ids, id_offsets = _to_ragged(
            self._word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        )
        word_indices = words.indices.to_numpy()
        lengths = np.diff(id_offsets)
        for rows in arrays.iter_chunk_slices(texts):
            offsets = word_offsets[rows.start : rows.stop + 1]
            indices = word_indices[offsets[0] : offsets[-1]]
            counts = lengths[indices]
            yield ids[
                arrays.ranges(id_offsets[indices], counts)
            ], arrays.lengths_to_offsets(counts)[offsets - offsets[0]]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode non-null texts in chunks, yielding a ragged array (token ids, offsets) for each chunk."""
        if self.by_word:
            for rows in arrays.iter_chunk_slices(texts, chunk_bytes=VOCABULARY_BYTES):
                yield from self._encode_by_word(texts[rows])
        else:
            for rows in arrays.iter_chunk_slices(texts):
                yield _to_ragged(map(self._ids, texts[rows].to_pylist()))


def _to_ragged(rows: Iterable[Iterable[int]]) -> tuple[np.ndarray, np.ndarray]:
    rows = list(rows)
    return np.fromiter(chain.from_iterable(rows), np.uint32), arrays.lengths_to_offsets(
        np.fromiter(map(len, rows), np.int64)
    )
