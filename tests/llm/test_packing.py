"""Tests comparing sequence packing with the reference tokenizer and naive best-fit bin packing."""

import math
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from larder.llm import packing, queries, tokens
from larder.llm.tokens import Encoder, SharedTokenizer
from larder.queries.tables import table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples


def vocabulary(name=tokens.DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(str(vocabulary()))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer.load(spark)


def assert_contiguous(packed_pdf, capacity):
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets - sorted_pdf["length"] == sorted_pdf["offset"]
    ).all() and end_offsets.max() <= capacity


@pytest.mark.parametrize("name", [tokens.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(rng, monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    reference_tokenizer = Tokenizer.from_file(str(vocabulary(name)))
    encoder = Encoder(vocabulary(name).read_text())
    for _ in range(3):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *(
                "".join(rng.choices("abé'sT1.\u0301İ \n\u2003", k=300))
                for _ in range(20)
            ),
        ]
        token_ids, token_counts = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, np.cumsum(token_counts)[:-1])
        ] == expected


def test_encoder_memory_stays_bounded_for_text_without_spaces(rng, ids_of):
    encoder = Encoder(vocabulary().read_text())
    baseline_bytes = pa.total_allocated_bytes()
    for _ in range(5):
        texts = ["".join(rng.choices("山川日月水火木金", k=400)) for _ in range(40)]
        assert encoder.encode(pa.array(texts))[0].tolist() == [
            token for text in texts for token in ids_of(text)[:-1]
        ]
    assert pa.total_allocated_bytes() - baseline_bytes < 50_000


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_match_linear_scan_best_fit(rng, limit):
    bins, free_spaces = packing.OpenBins(100, limit), []
    for length in rng.choices(range(1, 101), k=2_000):
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=100
        )
        if best_fit_space < 100:
            free_spaces.remove(best_fit_space)
        if best_fit_space > length:
            free_spaces = sorted(free_spaces)[len(free_spaces) == limit :] + [
                best_fit_space - length
            ]
        assert (
            bins.place(length)[1] == 100 - best_fit_space
            and len(bins) == len(free_spaces) <= limit
        )


def test_documents_round_trip_through_packed_sequences(spark, rng, tokenizer, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        " ".join(generate_words(rng, 30_000)),
    ]
    texts += [" ".join(generate_words(rng, rng.randrange(40))) for _ in range(100)]
    packed_df = packing.pack_documents(
        with_conflicting_columns(create_documents(spark, texts)),
        tokenizer,
        64,
        open_bins=4,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    pieces_pdf = packed_df.toPandas().sort_values("piece")
    assert_contiguous(pieces_pdf, 64)
    assert (pieces_pdf["start"] == pieces_pdf["piece"] * 64).all() and pieces_pdf[
        "doc_id"
    ].nunique() == len(texts)
    for doc_id, doc_pieces in pieces_pdf.groupby("doc_id"):
        parts = [
            sequences[piece.sequence_id][piece.offset :][: piece.length]
            for piece in doc_pieces.itertuples()
        ]
        assert (
            np.concatenate(parts).tolist() == ids_of(texts[doc_id])
            and (doc_pieces["length"][:-1] == 64).all()
        )


def test_sharded_packing_has_disjoint_sequences_and_ignores_partitioning(spark, rng):
    pieces_df = create_df(
        spark,
        "doc_id long, piece int, length long",
        [(doc_id, 0, rng.randrange(1, 65)) for doc_id in range(900)],
    )
    packed_df = packing.pack_pieces(pieces_df, 3, 64, lookahead=100)
    assert_contiguous(packed_df.toPandas(), 64)
    assert collect_tuples(packed_df) == collect_tuples(
        packing.pack_pieces(pieces_df.repartition(7), 3, 64, lookahead=100)
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer):
    docs_df = create_df(spark, DOCUMENT_SCHEMA, [{"doc_id": 1, "text": "a"}] * 2 + [{}])
    assert collect_tuples(
        packing.pack_documents(docs_df, tokenizer), "doc_id", "offset"
    ) == [(None, 4), (1, 0), (1, 2)]
    assert packing.pack_documents(docs_df.limit(0), tokenizer).isEmpty()


def test_packed_sequences_query_is_near_optimal_and_lossless(spark, data_dir, ids_of):
    packed_pdf = queries.packed_sequences(spark, data_dir).toPandas()
    assert_contiguous(packed_pdf, 4096)
    assert (
        packed_pdf["sequence_id"].nunique()
        <= math.ceil(packed_pdf["length"].sum() / 4096) + 1
    )
    expected = {
        (
            doc_id,
            start,
            zlib.crc32(np.array(token_ids[start : start + 4096], "<u4").tobytes()),
        )
        for doc_id, text in collect_tuples(
            table(spark, data_dir, "documents"), "doc_id", "text"
        )
        for token_ids in [ids_of(text)]
        for start in range(0, len(token_ids), 4096)
    }
    assert set(
        zip(packed_pdf["doc_id"], packed_pdf["start"], packed_pdf["ids_crc32"])
    ) == expected and len(packed_pdf) == len(expected)
