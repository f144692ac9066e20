import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quadrille.llm import jobs, packing, tokens
from quadrille.llm.packing import assemble_sequences, pack_documents
from quadrille.llm.tokens import ID_TYPE, Encoder
from tests.support import make_df, read_arrow_table

SCHEMA = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.default_vocabulary_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer)


def reference_token_ids(tokenizer, text, suffix_ids=()):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        ID_TYPE,
    ).tobytes()


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def reference_best_fit(sizes, capacity, max_open_windows):
    """Return the document IDs of each best-fit window in emission order. Assumes no document needs splitting."""
    emitted, open_windows = [], []
    for doc_id, size in enumerate(sizes):
        fullest_first = sorted(
            open_windows, key=lambda window: -sum(sizes[i] for i in window)
        )
        best_fit = next(
            (
                window
                for window in fullest_first
                if sum(sizes[i] for i in window) + size <= capacity
            ),
            [],
        )
        if not best_fit and len(open_windows) == max_open_windows:
            emitted.append(fullest_first[0])
        open_windows = [
            window
            for window in open_windows
            if window != best_fit and window not in emitted
        ]
        (
            emitted
            if sum(sizes[i] for i in best_fit) + size == capacity
            else open_windows
        ).append([*best_fit, doc_id])
    return emitted + sorted(
        open_windows, key=lambda window: -sum(sizes[i] for i in window)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 11), max_size=60), st.integers(1, 4))
def test_best_fit_matches_reference_including_ties(sizes, max_open_windows):
    documents = (
        packing._Piece(doc_id, 0, size, np.zeros(size))
        for doc_id, size in enumerate(sizes)
    )
    windows = packing._pack_best_fit(documents, 12, max_open_windows, max_room=12)
    assert [
        [piece.doc_id for piece in window.pieces] for window in windows
    ] == reference_best_fit(sizes, 12, max_open_windows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "\n", "^", "'s", "́", "\x85", "\x1c", "Σ", "<|endoftext|>"]
        )
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(tokenizer, encoder, parts):
    texts = [None, "".join(parts), *parts]
    assert list(encoder.encode(pa.array(texts))) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_encoder_handles_full_cache_and_whitespace_preserving_tokenizer(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 2)
    for base_tokenizer in (
        tokenizer,
        Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        ),
    ):
        encoder = Encoder(base_tokenizer)
        for text in ("one  two three\n", "three four"):
            assert list(encoder.encode(pa.array([text]))) == [
                reference_token_ids(base_tokenizer, text)
            ]


def test_best_fit_selects_tightest_window_and_evicts_fullest():
    pieces = [
        packing._Piece(doc_id, 0, size, np.zeros(size))
        for doc_id, size in enumerate([6, 7, 2, 5, 4, 23])
    ]
    windows = list(
        packing._pack_best_fit(pieces, length=10, open_windows=2, max_room=1)
    )
    contents = [
        [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
        for window in windows
    ]
    assert contents == [
        [(1, 7), (2, 2)],
        [(0, 6), (4, 4)],
        [(5, 10)],
        [(5, 10)],
        [(3, 5), (5, 3)],
    ]
    assert [window.is_leftover for window in windows] == [False] * 4 + [True]


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(0)
    texts = [(n, "some words " * rng.randint(1, 40)) for n in range(200)]
    texts += [
        (200, None),
        (201, ""),
        (202, "long " * 50_000),
        (None, "no id"),
        (203, "twice"),
        (203, "twice"),
    ]
    docs_df = make_df(
        spark, [(*row, "clash") for row in texts], f"{SCHEMA}, length string"
    ).repartition(5)
    packed_df = pack_documents(
        docs_df,
        jobs.default_vocabulary_path(),
        end_id=1,
        length=64,
        open_windows=4,
        max_padding=0.05,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    def explode_tokens(doc_id, start, ids):
        return [
            (str(doc_id), pos, token)
            for pos, token in enumerate(np.frombuffer(ids, ID_TYPE).tolist(), start)
        ]

    actual = []
    for piece in pieces:
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        actual += explode_tokens(piece.doc_id, piece.start, ids)
    expected = [
        token
        for doc_id, text in texts
        for token in explode_tokens(
            doc_id, 0, reference_token_ids(tokenizer, text, [1])
        )
    ]
    assert sorted(actual) == sorted(expected)
    lengths = sorted(sequence_lengths(pieces))
    assert 61 <= lengths[1] and lengths[-1] == 64


def test_pack_documents_handles_empty_input(spark):
    assert pack_documents(
        make_df(spark, [], SCHEMA), jobs.default_vocabulary_path(), end_id=1
    ).isEmpty()


def test_packed_documents_job_covers_all_tokens_with_low_padding(
    spark, data_dir, tokenizer
):
    pieces = jobs.packed_documents(spark, data_dir).collect()
    ids = {
        row["doc_id"]: reference_token_ids(tokenizer, row["text"], [1])
        for row in read_arrow_table(data_dir, "documents").to_pylist()
    }
    token_counts = dict.fromkeys(ids, 0)
    for piece in sorted(pieces):
        assert piece.start == token_counts[
            piece.doc_id
        ] and 4 * piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in ids.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.985 * 2048 * len(lengths)
