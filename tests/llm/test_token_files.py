"""Tests for token file round trips and zero-copy random access to sequences."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sendtally.llm.encoding import Encoder
from sendtally.llm.queries import ENCODING_VOCABULARY, resolve_vocabulary_path
from sendtally.llm.token_files import (
    TokenLayout,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_documents,
    generate_text,
)
from tests.support import collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0  　.,'#<|é9ß봄🙂",
    "  ",
    "it",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[ENCODING_VOCABULARY, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_vocabulary_path(request.param)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize(
    "layout",
    [TokenLayout(2, sequence_length=16, batch_sequences=50), TokenLayout(70_000)],
    ids=["16", "32"],
)
def test_documents_and_sequences_round_trip_in_doc_id_order(spark, tmp_path, layout):
    rows = [
        *make_documents(
            ["# has the end id", *(generate_text(n, n) for n in range(60))]
        ),
        *EDGE_CASE_ROWS,
    ]
    output_dir = str(tmp_path / "the tokens")
    vocab_path = resolve_vocabulary_path(ENCODING_VOCABULARY)
    write_token_files(documents(spark, rows), vocab_path, output_dir, layout)
    # Simulate an orphaned file from a failed task, deliberately corrupted for this test.
    Path(output_dir, "part-00000-0000-lost.arrow").write_bytes(b"cut off")

    stored_rows = collect_sorted_tuples(
        read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, lengths, packed_ids = zip(*stored_rows)
    token_ids = [np.frombuffer(buffer, "<u4").tolist() for buffer in packed_ids]
    texts = [row.get("text", "") for row in rows]
    encodings = Tokenizer.from_file(vocab_path).encode_batch(
        texts, add_special_tokens=False
    )
    expected = sort_rows(
        (row.get("doc_id"), [*enc.ids, layout.end_id])
        for row, enc in zip(rows, encodings)
    )
    assert sort_rows(zip(doc_ids, token_ids)) == expected and list(doc_ids) == [
        doc_id for doc_id, _ in expected
    ]
    assert list(lengths) == list(map(len, token_ids)) and list(starts) == [
        0,
        *accumulate(lengths[:-1]),
    ]

    sequences = TokenSequences(output_dir)
    allocated_before = pa.total_allocated_bytes()
    reversed_sequences = [sequences[index] for index in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(row), len(mask)) for row, mask in reversed_sequences} == {
        (layout.sequence_length,) * 2
    }
    unmasked_ids = np.concatenate(
        [row[mask.to_pylist()] for row, mask in reversed(reversed_sequences)]
    )
    assert unmasked_ids.tolist() == [
        token for document in token_ids for token in document
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), vocab_path, output_dir, layout)


def test_large_partition_is_split_into_multiple_files(spark, tmp_path):
    docs_df = documents(spark, make_documents([LONG_TEXT] * 36))
    vocab_path = resolve_vocabulary_path(ENCODING_VOCABULARY)
    write_token_files(docs_df, vocab_path, str(tmp_path), TokenLayout(2, file_tokens=9))
    stored_rows = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    )
    doc_length = stored_rows[0][2]
    assert stored_rows == [(n, n * doc_length, doc_length) for n in range(36)]
    assert any(tmp_path.glob("part-*-0001-*.arrow"))


def test_empty_input_produces_no_sequences(spark, tmp_path):
    vocab_path = resolve_vocabulary_path(ENCODING_VOCABULARY)
    write_token_files(documents(spark, []), vocab_path, str(tmp_path), TokenLayout(2))
    assert len(TokenSequences(str(tmp_path))) == 0
