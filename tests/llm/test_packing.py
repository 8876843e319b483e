"""Test token ids against the ``tokenizers`` library, and the packing heuristic and round trip."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazecast.llm import queries
from hazecast.llm.byte_bpe import ByteBpeTokenizer
from hazecast.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from tests.llm.corpora import make_documents, random_text, with_clashing_columns

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　​<>1é語", "'s", "'", "word", "<|endoftext|>", "😀"]
TEXTS = st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpeTokenizer(queries.resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library_ids():
    reference = Tokenizer.from_file(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, max_size=5))
@example(texts=[" " * 300_000 + "a", "a" * 100_000, "a < > b <", " >", "end ", "start"])
def test_token_ids_match_tokenizers_library(tokenizer, library_ids, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(library_ids, texts))


def test_added_tokens_are_matched_unless_disabled(tokenizer):
    texts = pa.array(["x <|endoftext|> y"])
    assert tokenizer.encode(texts).values.tolist() == [87, 220, 50256, 331]
    literal_tokenizer = ByteBpeTokenizer(
        queries.resolve_tokenizer_path("byte_bpe_50k.json"), match_added=False
    )
    assert 50256 not in literal_tokenizer.encode(texts).values


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpeTokenizer(queries.resolve_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_packer_chooses_bin_that_minimizes_sum_of_squares(lengths):
    def placement_cost(bin_index: int, length: int) -> tuple[int, int]:
        counts = Counter(
            gap - length * (index == bin_index) for index, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if gap), gaps[bin_index]

    gaps, packer = [], SumOfSquaresPacker(12)
    for length in lengths:
        bin_index, offset = packer.place(length)
        if candidate_bins := [index for index, gap in enumerate(gaps) if gap >= length]:
            assert placement_cost(bin_index, length) == min(
                placement_cost(index, length) for index in candidate_bins
            )
        else:
            gaps.append(12)
        assert offset == 12 - gaps[bin_index]
        gaps[bin_index] -= length


def test_packed_sequences_round_trip_every_document(spark, tokenizer, library_ids):
    rng = random.Random(0)
    texts = [None, "", " a" * 63, " a" * 64, " a" * 127, random_text(0, 40_000)]
    texts += [random_text(seed, rng.randint(1, 40)) for seed in range(400)] + [
        "tie"
    ] * 50
    pieces = tokenize_and_chunk(
        with_clashing_columns(make_documents(spark, enumerate(texts))), tokenizer, 2, 64
    )
    packed = pack_pieces(pieces, 64, pool_pieces=1000)

    ids_by_piece = {}
    sequences = assemble_sequences(packed).collect()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset and (piece.piece == 0 or piece.length == 64)
            ids_by_piece[piece.doc_id, piece.piece] = ids[
                offset : (offset := offset + piece.length)
            ]
        assert offset == len(ids) <= 64
    expected = [token for text in texts for token in (*library_ids(text), 2)]
    assert [
        token for key in sorted(ids_by_piece) for token in ids_by_piece[key]
    ] == expected
    assert len(sequences) <= math.ceil(len(expected) / 64) + 12
    repartitioned = pack_pieces(pieces.repartition(7), 64, pool_pieces=1000)
    assert sorted(repartitioned.collect()) == sorted(packed.collect())


def test_duplicate_rows_null_ids_and_empty_input(spark, tokenizer):
    rows = [(1, "same"), (1, "same"), (None, "same")]
    packed = pack_pieces(
        with_clashing_columns(
            tokenize_and_chunk(make_documents(spark, rows), tokenizer, 2)
        )
    )
    assert sorted(packed.select("sequence_id", "offset").collect()) == [
        (0, 0),
        (0, 2),
        (0, 4),
    ]
    assert (
        pack_pieces(
            tokenize_and_chunk(make_documents(spark, []), tokenizer, 2)
        ).collect()
        == []
    )


def test_query_has_correct_checksums_and_low_padding_overhead(
    spark, small_data, library_ids
):
    plan = queries.packing_plan(spark, small_data).toPandas()
    texts = pd.read_parquet(f"{small_data}/documents.parquet").set_index("doc_id").text
    ids = {
        doc_id: np.array([*library_ids(text), 2], "<u4")
        for doc_id, text in texts.items()
    }
    for piece in plan.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert plan.groupby("doc_id").length.sum().to_dict() == {
        k: len(v) for k, v in ids.items()
    }
    assert plan.sequence_id.nunique() <= 1.01 * plan.length.sum() / 1024
