"""Tests for tokenization and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buyerscope.llm import jobs, packing
from buyerscope.llm.packing import (
    DocumentPiece,
    SumOfSquaresPacker,
    pack_sequences,
    pack_documents,
)
from buyerscope.llm.tokenizing import TokenEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    load_sample_texts,
)

FRAGMENTS = [*" \n\t\u00a0\u3000\x1c\x85'a1.", "  ", "'s", "the"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(Path(jobs.default_tokenizer()).read_text())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_pieces(lengths):
    return [
        DocumentPiece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def get_sequence_lengths(rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] and row.length > 0
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_token_ids_match_reference_tokenizer(tokenizer, encoder, texts):
    texts = [*texts, "a <|endoftext|> b"]
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_encoder_supports_other_tokenizer_types():
    path = Path(jobs.default_tokenizer()).with_name("word_bpe_49k.json")
    text = "Some  Text é"
    [actual] = TokenEncoder(path.read_text()).encode(pa.array([text]))
    assert actual.tolist() == encode_text(Tokenizer.from_file(str(path)), text)


def test_each_placement_minimises_sum_of_squares():
    packer = SumOfSquaresPacker(12)
    rng = random.Random(0)
    for piece in make_pieces(rng.choices([2, 3, 5, 7, 8, 12], k=500)):
        level_counts = Counter(
            {level: len(sequences) for level, sequences in packer.windows.items()}
        )
        length, costs = len(piece.ids), {}
        for level in (level for level in [0, *+level_counts] if level + length <= 12):
            new_counts = level_counts + Counter([level + length]) - Counter([level])
            costs[level] = sum(new_counts[fill] ** 2 for fill in range(1, 12)), -level
        assert packer.best_level(length) == min(costs, key=costs.get)
        packer.place(piece)


def test_packing_without_gap_limit_is_dense_and_keeps_short_documents_intact():
    lengths = np.random.default_rng(0).lognormal(6, 1, 5_000).astype(int) + 1
    sequences = list(pack_sequences(make_pieces(lengths), 1024, max_gap=1024))
    assert sum(map(len, sequences)) == np.ceil(lengths / 1024).sum()
    assert lengths.sum() / (1024 * len(sequences)) > 0.98


def test_unpackable_pieces_are_split_with_bounded_buffering(monkeypatch):
    monkeypatch.setattr(packing, "OPEN_TOKENS", 50 * 100)
    stream = iter(make_pieces([60] * 1_000))
    sequences = pack_sequences(stream, 100, max_gap=3)
    next(sequences)
    assert next(stream).doc_id == 50
    assert 1 + len(list(sequences)) == 600


def test_packing_preserves_all_tokens_of_edge_case_rows(large_spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "x<|endoftext|>", " the" * 63, " the" * 64]
    texts += [generate_random_text(n, n) for n in range(60)]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    docs_df = make_documents_df(large_spark, rows)
    packed = pack_documents(docs_df, jobs.default_tokenizer(), 64, 7, 4).collect()
    actual = Counter(
        (row.doc_id, row.doc_tokens, position, token)
        for row in packed
        for position, token in enumerate(
            np.frombuffer(row.token_ids, "<u4").tolist(), row.start
        )
    )
    expected = [(doc_id, [*encode_text(tokenizer, text), 7]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *pair) for doc_id, ids in expected for pair in enumerate(ids)
    )
    assert (
        max(get_sequence_lengths(packed)) == 64
        and sum(length < 60 for length in get_sequence_lengths(packed)) <= 3
    )


def test_empty_table(spark):
    assert (
        pack_documents(make_documents_df(spark, []), jobs.default_tokenizer()).count()
        == 0
    )


def test_job_packs_every_token_once_with_little_padding(spark, sample_dir, tokenizer):
    ids_by_doc = {
        doc_id: [*encode_text(tokenizer, text), 0]
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    packed = jobs.packed_sequences(spark, sample_dir).collect()
    token_counts = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.start):
        assert (row.start, row.doc_tokens) == (
            token_counts[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        token_counts[row.doc_id] += row.length
        piece = np.array(
            ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(piece.tobytes())
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        max(get_sequence_lengths(packed)) == 1024
        and np.mean(get_sequence_lengths(packed)) > 0.99 * 1024
    )
