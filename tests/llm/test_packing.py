import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnloom.llm import jobs
from churnloom.llm.defaults import PACKING_TOKENIZER
from churnloom.llm.encoding import TextEncoder, serialize_token_ids
from churnloom.llm.packing import BinPacker, Piece, assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_clashing_columns,
)

FRAGMENTS = [*"ab1.é  \n\n\t\r\x1c\u0085     　😀", "'s", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}")


@pytest.fixture
def encoder(tokenizer_dir):
    return TextEncoder.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}")


def expected_pieces(tokenizer, rows, capacity, eos_id):
    """Yield (doc_id, start, document token count, serialized token IDs) for each expected piece."""
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        for start in range(0, len(token_ids), capacity):
            yield doc_id, start, len(token_ids), serialize_token_ids(
                *token_ids[start : start + capacity]
            )


def check_sequence_lengths(pieces, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sequence lengths."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        offsets = list(accumulate((piece.length for piece in sequence), initial=0))
        assert [piece.offset for piece in sequence] == offsets[:-1] and offsets[
            -1
        ] <= capacity
    return [sum(piece.length for piece in sequence) for sequence in sequences.values()]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name):
    reference_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    small_cache_encoder = TextEncoder(reference_tokenizer.to_str(), max_words=20)

    @settings(database=None, deadline=None, max_examples=300)
    @given(TEXTS)
    def assert_token_ids_match(texts):
        encoded = small_cache_encoder.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        actual = [
            encoded.data[start:end].tobytes() for start, end in pairwise(encoded.bounds)
        ]
        assert actual == [
            serialize_token_ids(
                *reference_tokenizer.encode(text, add_special_tokens=False).ids
            )
            for text in texts
        ]

    assert_token_ids_match()


def test_bin_packer_uses_best_fit_and_evicts_fullest_bin():
    packer = BinPacker(capacity=10, limit=2)
    emitted = list(
        packer.place(
            Piece(None, 0, 0, b"", length) for length in (5, 7, 2, 10, 6, 5, 8)
        )
    )
    assert [[piece.length for piece in sequence] for sequence in emitted] == [
        [10],
        [7, 2],
        [5, 5],
    ]
    assert [[piece.length for piece in sequence] for sequence in packer.drain()] == [
        [6],
        [8],
    ]


def test_every_token_of_edge_case_rows_is_packed_exactly_once(
    spark, tokenizer, encoder
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_prose(1)),
        (50, make_prose(2, 30_000)),
        (51, "twice"),
        (51, "twice"),
    ]
    packed_df = pack_documents(
        with_clashing_columns(make_documents(spark, rows)),
        encoder,
        7,
        capacity=48,
        open_windows=3,
    )
    pieces = packed_df.collect()
    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.token_ids))
        for piece in pieces
    )
    assert actual == Counter(expected_pieces(tokenizer, rows, 48, 7))

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=9, capacity=48).collect()
    }
    assert sorted(row.length for row in sequences.values()) == sorted(
        check_sequence_lengths(pieces, 48)
    )
    for piece in pieces:
        assert (
            sequences[piece.sequence_id]
            .token_ids[4 * piece.offset :]
            .startswith(piece.token_ids)
        )
    for row in sequences.values():
        assert row.token_ids[4 * row.length :] == serialize_token_ids(9) * (
            48 - row.length
        ) * (row.length.bit_count() > 1)


def test_partial_sequences_are_merged_across_partitions(spark, encoder):
    docs_df = spark.range(20, numPartitions=20).selectExpr(
        "string(id) AS name", "'a' AS body"
    )
    pieces = pack_documents(
        docs_df, encoder, 0, key="name", text="body", capacity=8
    ).collect()
    assert check_sequence_lengths(pieces, 8) == [8] * 5


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_documents(make_documents(spark, []), encoder, 0).collect() == []


def test_job_packs_all_documents_with_little_padding(spark, small, tokenizer):
    pieces = jobs.packing_layout(spark, small).collect()
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small}/documents.parquet").to_pylist()
    ]
    expected = [
        (*metadata, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_pieces(tokenizer, rows, 1024, 0)
    ]
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, piece.length, piece.ids_crc32)
        for piece in pieces
    ]
    assert sorted(actual) == sorted(expected)
    lengths = check_sequence_lengths(pieces, 1024)
    assert sum(lengths) > 0.98 * 1024 * len(lengths)
