"""Tests for sequence packing: plans are checked against the lower bound, and sequences against the tokenizer."""

import random
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from signalmill.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from signalmill.llm.packing_plan import plan_sequences
from signalmill.llm.queries import PACKING_TOKENIZER
from signalmill.llm.token_ids import TextEncoder, tokenizer_file
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns

LOGNORMAL_LENGTHS = (
    np.random.default_rng(0).lognormal(6.3, 0.9, 200_000).astype(int) % 2048 + 1
)


@pytest.mark.parametrize(
    "lengths, most",
    [
        ([], 0),
        ([1] * 5000, 3),
        ([1025] * 7 + [2048], 8),
        # Greedy longest-first packing would use 11 sequences for every 9 that exact-fit patterns need.
        ([1030] * 600 + [520] * 600 + [515] * 600 + [503] * 600 + [1008] * 300, 900),
        (LOGNORMAL_LENGTHS, 1.0005 * LOGNORMAL_LENGTHS.sum() / 2048),
    ],
)
def test_plan_packs_all_pieces_within_sequence_limit(lengths, most):
    plan = plan_sequences(np.bincount(np.array(lengths, int), minlength=2049))
    assert Counter(
        length for pattern in plan.elements() for length in pattern
    ) == Counter(lengths)
    assert all(sum(pattern) <= 2048 for pattern in plan) and plan.total() <= most


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    parts = [*"aZéÉßẞµ×ÿŸKİΣ.,'!#*7 \n\t\x1c\x85\xa0\u0301\0😀", " ", " ", "'s", "The"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert TextEncoder(tokenizer.to_str()).ids(pa.array(texts)).to_pylist() == expected


def test_encoder_is_freed_as_soon_as_it_is_unreferenced():
    encoder_ref = weakref.ref(
        TextEncoder(Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER)).to_str())
    )
    assert encoder_ref() is None


def test_sequences_are_contiguous_and_preserve_all_tokens_in_order(spark):
    rng = random.Random(2)
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    texts = [generate_text(rng, rng.randint(1, 40), "de") for _ in range(300)]
    texts += [
        None,
        "",
        "a " * 63,
        "a " * 64,
        generate_text(rng, 20_000),
        *["the same"] * 200,
    ]
    rows, tokenizer, expected = (
        [*enumerate(texts), (0, texts[0])],
        Tokenizer.from_file(tokenizer_path),
        [],
    )
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    packed_df = pack_pieces(
        split_into_pieces(
            documents(spark, [*rows, (None, "x")]),
            tokenizer_path,
            capacity=64,
            id_bytes=2,
        ),
        capacity=64,
    )
    sequences = [
        np.frombuffer(ids, "<u2").tolist()
        for _, ids in collect_sorted_rows(
            assemble_sequences(packed_df), "sequence_id", "ids"
        )
    ]
    placements = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    assert [
        (*key, sequences[sequence_id][offset : offset + length])
        for *key, sequence_id, offset, length in placements
    ] == sorted(expected)
    num_tokens = sum(len(ids) for *_, ids in expected)
    assert (
        sum(map(len, sequences)) == num_tokens
        and max(map(len, sequences)) == 64
        and len(sequences) < 1.01 * num_tokens / 64
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces_df = make_df(spark, [(1, 0, 5), (2, 0, 3)], "doc_id long, piece int, n long")
    pieces_df = (
        with_clashing_columns(pieces_df).drop("length").withColumnRenamed("n", "length")
    )
    assert collect_sorted_rows(
        pack_pieces(pieces_df, 8), "shelf", "row", "sequence_id", "offset"
    ) == [("extra", "extra", 0, offset) for offset in (0, 5)]
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack_pieces(pieces_df, 4)
