import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import assert_same_rows, collect_tuples
from tillroll.llm import queries
from tillroll.llm.packing import pack, sequences
from tillroll.llm.tokenizing import Encoder


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequentially(rows: list[tuple], path: str, seq_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    chunks = []
    global_offset = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while chunk := token_ids[
            start : start + seq_length - global_offset % seq_length
        ]:
            token_bytes = np.array(chunk, "<u4").tobytes()
            chunks.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    len(token_ids),
                    *divmod(global_offset, seq_length),
                    token_bytes,
                )
            )
            start = start + len(chunk)
            global_offset = global_offset + len(chunk)
    return chunks


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Tokenizer.from_file(tokenizer_path()).to_str())


FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "'s",
        "İ",
        "ß",
        "ΟΣ",
        "Word",
        "́",
        ".",
        "!",
        " ",
        "\x1c",
        "\xa0",
        "\x0b",
    ]
)


@given(
    st.lists(
        st.lists(
            FRAGMENTS | st.text(st.characters(max_codepoint=0x24F)) | st.text()
        ).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300, database=None)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert encoder.by_word
    actual = [
        row.tolist()
        for ids, offsets in encoder.encode(pa.array(texts))
        for row in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.background
@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packs_edge_case_rows_in_order(spark, name):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, generate_text(1, 100_000)]),
        (50, "twice"),
        (50, "twice"),
    ]
    chunks_df = pack(documents(spark, rows), tokenizer_path(name), end_id=1, length=64)
    assert_same_rows(
        collect_tuples(chunks_df), pack_sequentially(rows, tokenizer_path(name), 64)
    )


def test_distributes_identical_rows_across_multiple_tasks(spark, as_on_a_cluster):
    rows = [(None, "the same row again")] * 900
    chunks_df = pack(documents(spark, rows), tokenizer_path(), end_id=1, length=64)
    assert len(chunks_df.inputFiles()) > 1
    assert_same_rows(
        collect_tuples(chunks_df), pack_sequentially(rows, tokenizer_path(), 64)
    )


@pytest.mark.background
def test_query_matches_sequential_packing(spark, small_tables):
    rows = sorted(read_table_rows(small_tables, "documents", "doc_id", "text"))
    chunks = pack_sequentially(rows, tokenizer_path(), 2048)
    expected = [(*chunk[:3], zlib.crc32(chunk[-1]), *chunk[3:-1]) for chunk in chunks]
    assert_same_rows(
        collect_tuples(queries.packed_pieces(spark, small_tables)), expected
    )


@pytest.mark.background
@pytest.mark.parametrize(("words", "padding"), [(9, 0), (10, 3)])
def test_pads_last_sequence_only_when_length_is_not_power_of_two(spark, words, padding):
    (token_id,) = Tokenizer.from_file(tokenizer_path()).encode("a").ids
    chunks_df = pack(
        documents(spark, [(1, "a"), (2, "a " * words)]),
        tokenizer_path(),
        end_id=1,
        length=8,
    )
    first, last = sorted(collect_tuples(sequences(chunks_df, pad_id=7, length=8)))
    assert np.frombuffer(first[3] + last[3], "<u4").tolist() == [
        token_id,
        1,
        *[token_id] * words,
        1,
        *[7] * padding,
    ]
    assert [(boundary["doc_id"], boundary["offset"]) for boundary in first[2]] == [
        (1, 0),
        (2, 2),
    ]
