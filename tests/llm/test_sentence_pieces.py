"""Tests that SentencePiece encoding matches the library and a reference Viterbi search across chunk boundaries."""

import random
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor

from signalmill.llm.piece_lattice import Vocabulary
from signalmill.llm.queries import PIECE_MODEL
from signalmill.llm.sentence_pieces import decode, encode, encode_with_vocabulary
from signalmill.llm.token_ids import tokenizer_file
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_text


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(PIECE_MODEL)


@pytest.mark.parametrize("chunk_characters", [3, 37, 4096])
def test_token_ids_match_sentencepiece_and_round_trip(
    spark, model_file, chunk_characters
):
    rng = random.Random(chunk_characters)
    parts = [
        "the",
        "international",
        "a",
        "ing",
        " ",
        " ",
        "   ",
        "\n",
        "\t",
        "-",
        "=",
        "2024",
        "é",
        "梦",
        "😀",
        "\0",
        "<s>",
        "\u0301",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [
        None,
        "",
        " ",
        " " * 101 + "x",
        "a" * 301,
        "=" * 333,
        generate_text(rng, 5 * chunk_characters, "fr"),
    ]
    texts.append(generate_text(rng, chunk_characters).replace(" ", ""))
    rows = [*enumerate(texts), *[(len(texts), texts[-2])] * 2]
    processor = SentencePieceProcessor(model_file=model_file)

    encoded_df = encode(
        documents(spark, [*rows, (None, "x")]), model_file, chunk_characters
    )
    actual = collect_sorted_rows(
        decode(encoded_df, model_file), "doc_id", "ids", "text", "chunks"
    )
    assert [row[:3] for row in actual] == [
        (doc_id, processor.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert actual[-1][3] > 20


def test_unigram_encoding_finds_viterbi_path(spark, model_file):
    rng = random.Random(1)
    pieces = sorted(
        {
            " ",
            "a",
            "b",
            *(
                rng.choice(["", " "]) + "".join(rng.choices("ab", k=rng.randint(1, 5)))
                for _ in range(40)
            ),
        }
    )
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    vocabulary = Vocabulary(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        scores,
        len(pieces),
        [],
        by_merges=False,
    )

    @cache
    def best_score(text: str) -> float:
        return max(
            (
                scores[piece] + best_score(text[len(piece) :])
                for piece in pieces
                if text.startswith(piece)
            ),
            default=0,
        )

    texts = [
        "".join(rng.choices("ab ", [9, 9, 1], k=rng.randint(1, 90))) for _ in range(100)
    ]
    encoded_df = encode_with_vocabulary(
        documents(spark, enumerate(texts)),
        vocabulary,
        SentencePieceProcessor(model_file=model_file),
        7,
    )
    for doc_id, ids in collect_sorted_rows(encoded_df, "doc_id", "ids"):
        assert "".join(pieces[token_id] for token_id in ids) == f" {texts[doc_id]}"
        assert sum(scores[pieces[token_id]] for token_id in ids) == pytest.approx(
            best_score(f" {texts[doc_id]}")
        )


def test_decode_handles_null_special_and_invalid_ids(spark, model_file):
    word_id, utf8_lead_byte_id = 272, 3 + 0xC3
    rows = enumerate(
        [None, [], [1, word_id, 2], [word_id, None, -1, 10**6], [utf8_lead_byte_id]]
    )
    decoded_df = decode(make_df(spark, rows, "doc_id long, ids array<int>"), model_file)
    assert [text for _, text in collect_sorted_rows(decoded_df, "doc_id", "text")] == [
        None,
        "",
        "the",
        "the" + " ⁇ " * 3,
        "\ufffd",
    ]
