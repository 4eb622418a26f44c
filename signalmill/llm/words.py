"""Cutting batches of texts into words inside a task, without making a Python object for each word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

_SLICE_BYTES = 2 * 1024 * 1024
_CACHED_WORDS = 1_000_000
_CACHE_SLOTS = 8 * _CACHED_WORDS
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over their range, one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``max_bytes`` of ``text``. A longer text is a batch of its own."""
    for batch in batches:
        before = np.concatenate(
            [[0], np.cumsum(pc.binary_length(batch["text"]).to_numpy())]
        )
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                int(np.searchsorted(before, before[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end


@dataclass(frozen=True)
class Words:
    """The words of some texts. Text ``i`` consists of ``distinct`` at ``codes[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes, lower: bool = False) -> "Words":
        """Cut at white space and at other ASCII ``separators``, dropping them. ``lower`` folds only A to Z."""
        table = bytes.maketrans(separators, b" " * len(separators))
        data, offsets = _to_bytes_and_offsets(texts)
        parts = pc.ascii_split_whitespace(
            _to_string_array(data.translate(table.lower() if lower else table), offsets)
        )
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        words_before = np.concatenate([[0], np.cumsum(is_word)])
        return cls._of(
            parts.values.filter(is_word), words_before[parts.offsets.to_numpy()]
        )

    @classmethod
    def with_leading_spaces(cls, texts: pa.Array) -> "Words":
        """Cut before each run of spaces and drop nothing."""
        data, offsets = _to_bytes_and_offsets(texts)
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = is_space[1:] & ~is_space[:-1]
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        return cls._of(_to_string_array(data, cuts), np.searchsorted(cuts, offsets))

    @classmethod
    def _of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash for each distinct word, the same in every task."""
        distinct = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )

    def hashes(self) -> np.ndarray:
        """The hash of every word."""
        return self.distinct_hashes()[self.codes]

    def by_text(self, per_word: np.ndarray) -> list[np.ndarray]:
        """Cut an array with one entry per word into one array per text."""
        return np.split(per_word, self.bounds[1:-1])

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """Add up an array with one entry per word for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(per_word, dtype=np.float64)])[self.bounds]
        )


def hash_lowercase_words(texts: pa.Array) -> list[np.ndarray]:
    """For each text, a 64-bit hash of each word between white space, with A to Z folded.

    Most words fit in two 64-bit loads, which is several times faster than finding the distinct ones first.
    """
    data, offsets = _to_bytes_and_offsets(texts)
    spaced = b" ".join(
        [
            b"",
            *(data[start:end] for start, end in pairwise(offsets.tolist())),
            b" " * 16,
        ]
    )
    spaced = spaced.translate(
        bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE)).lower()
    )
    is_space = np.frombuffer(spaced, np.uint8) == ord(" ")
    edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    eight_bytes = np.ndarray(len(spaced) - 7, "<u8", spaced, strides=(1,))
    hashes = mix64(lengths.astype(np.uint64))
    for skipped in (0, 8):
        hashes = mix64(
            hashes
            ^ eight_bytes[starts + skipped]
            & _LOW_BYTES[np.clip(lengths - skipped, 0, 8)]
        )
    for word in np.flatnonzero(lengths > 16).tolist():
        hashes[word] = xxhash.xxh3_64_intdigest(
            spaced[starts[word] : starts[word] + lengths[word]]
        )
    return np.split(
        hashes, np.searchsorted(starts, offsets[1:-1] + np.arange(1, len(offsets) - 1))
    )


class WordCache:
    """Turns texts into token ids, calling ``encode`` only for words that it has not met lately.

    A word's hash picks a slot, which points at the last word stored through it. The two words are compared,
    so a clash costs another call of ``encode`` and never gives wrong ids.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode = encode
        self._forget()

    def ids(self, words: Words) -> pa.ListArray:
        """For each text, the ids of its words one after the other."""
        if len(self._words) > _CACHED_WORDS:
            self._forget()
        slots = words.distinct_hashes() % np.uint64(_CACHE_SLOTS)
        places = self._places[slots]
        stored = self._words.take(pa.array(places, mask=places < 0))
        is_new = (
            pc.not_equal(stored, words.distinct)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        if is_new.any():
            new = words.distinct.filter(is_new)
            self._places[slots[is_new]] = places[is_new] = len(self._words) + np.arange(
                len(new)
            )
            self._words = pa.concat_arrays([self._words, new])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(new.to_numpy(zero_copy_only=False).tolist())]
            )
        per_word = self._ids.take(places).take(words.codes)
        return pa.ListArray.from_arrays(
            per_word.offsets.take(words.bounds), per_word.values
        )

    def _forget(self) -> None:
        self._places = np.full(_CACHE_SLOTS, -1, np.int32)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts in a row, and the positions between which each text lies."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def _to_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
