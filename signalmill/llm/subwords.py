"""Hashed character n-grams for a batch of texts, computed once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from signalmill.llm.words import Words

# Reserved bucket for n-grams that would cross a word boundary. It does not represent a feature.
NULL_BUCKET = 0

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Subwords:
    """Hashed n-grams. ``buckets`` has one row per n-gram size and one column per character of each distinct word.

    Each word is padded with a space on both sides, and consecutive ``bounds`` delimit its columns.
    """

    words: Words
    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, sizes: range, bucket_bits: int) -> "Subwords":
        bounds = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(words.distinct).to_numpy() + 2)]
        )
        padded = (
            " "
            + "  ".join(words.distinct.to_numpy(zero_copy_only=False))
            + " " * sizes.stop
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])

        hashes = np.zeros(bounds[-1], np.uint32)
        buckets = np.empty((len(sizes), bounds[-1]), np.int32)
        for size in range(1, sizes.stop):
            hashes = (
                (hashes ^ (hashes >> np.uint32(15)))
                + code_points[size - 1 : size - 1 + bounds[-1]]
            ) * _HASH_MULTIPLIER
            if size in sizes:
                bucket = np.maximum(
                    hashes >> np.uint32(32 - bucket_bits), NULL_BUCKET + 1
                )
                buckets[size - sizes.start] = np.where(
                    remaining_chars >= size, bucket, NULL_BUCKET
                )
        return cls(words, buckets, bounds)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the n-gram weights for each text. ``weights`` must be 0 at ``NULL_BUCKET``."""
        char_weights = sum(weights[row] for row in self.buckets)
        return self.words.sums(
            np.add.reduceat(char_weights, self.bounds[:-1], dtype=np.float64)[
                self.words.codes
            ]
        )

    def bag(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bag of n-grams for the given words as buckets and counts. A bucket may appear more than once."""
        unique_codes, word_counts = np.unique(codes, return_counts=True)
        lengths = self.bounds[unique_codes + 1] - self.bounds[unique_codes]
        columns = np.repeat(
            self.bounds[unique_codes + 1] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        buckets = self.buckets[:, columns].ravel()
        counts = np.tile(np.repeat(word_counts, lengths), len(self.buckets))
        return buckets[buckets != NULL_BUCKET], counts[buckets != NULL_BUCKET]
