"""Tests for the word encoding cache."""

import random

import pyarrow as pa
import pytest

from signalmill.llm import words
from signalmill.llm.words import WHITE_SPACE, WordCache, Words
from tests.llm.corpus import generate_text


def code_points(strings: list[str]) -> pa.ListArray:
    return pa.array(
        [list(map(ord, string)) for string in strings], pa.list_(pa.int32())
    )


@pytest.mark.parametrize("slots, capacity", [(1, 10_000), (64, 10_000), (10_000, 50)])
def test_slot_collisions_and_full_cache_do_not_change_ids(monkeypatch, slots, capacity):
    monkeypatch.setattr(words, "_CACHE_SLOTS", slots)
    monkeypatch.setattr(words, "_CACHED_WORDS", capacity)
    rng = random.Random(1)
    cache = WordCache(code_points)
    for size in (0, 30, 30, 0, 1, 30):
        texts = [generate_text(rng, size, "de") for _ in range(5)]
        actual = cache.ids(Words.split(pa.array(texts), WHITE_SPACE))
        assert actual.equals(code_points([text.replace(" ", "") for text in texts]))


def test_cached_words_are_not_reencoded():
    encoded = []

    def encode_spy(strings: list[str]) -> pa.ListArray:
        encoded.extend(strings)
        return code_points(strings)

    cache = WordCache(encode_spy)
    for text in ("a b a", "b c", "c a"):
        cache.ids(Words.split(pa.array([text]), WHITE_SPACE))
    assert encoded == ["a", "b", "c"]
