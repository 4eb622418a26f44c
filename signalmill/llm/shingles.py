"""Word shingling, similarity bounds, and the ``mapInArrow`` functions used by the Jaccard join."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from signalmill.llm.words import hash_lowercase_words, mix64, split_text_batches

# Band ``b`` covers set sizes above ``2 ** (b - 1)`` up to ``2 ** b``. A signature's low bits store its band.
BANDS = 32

# Sketch size in 64-bit words. Each shingle flips one bit, so Hamming distance never exceeds the symmetric difference.
SKETCH_WORDS = 8

SUMMARIES_SCHEMA = (
    "doc_id long, text_hash long, size long, set_digest binary, sketch array<long>"
)
SHINGLES_SCHEMA = "doc_id long, component long, size long, signature long"
SIGNATURES_SCHEMA = "doc_id long, signature long"
ENTRIES_SCHEMA = (
    "doc_id long, size long, segment long, signature long, is_whole boolean"
)
OVERLAPS_SCHEMA = "doc_id long, partner_id long, common long, total long"

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: the shingle size in ``words`` and the minimum Jaccard similarity in ``percent``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text below the shingle size forms one shingle.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )

    def bands(self, size: int) -> range:
        """Return the bands that cover a set of this size and any smaller set it could match."""
        min_partner_size = -(-size * self.percent // 100)
        return (
            range((min_partner_size - 1).bit_length(), (size - 1).bit_length() + 1)
            if size
            else range(0)
        )

    def segments(self, band: int) -> int:
        """Return a band's segment count: the maximum symmetric difference of a matching pair, plus a margin."""
        max_differences = 2**band * (100 - self.percent) // self.percent
        return max_differences + max_differences // 5 + 9

    def differences_sql(self, size: str, partner_size: str) -> str:
        """Build SQL for the maximum symmetric difference between two matching sets of these sizes."""
        return f"(({size} + {partner_size}) * {100 - self.percent} DIV {100 + self.percent})"


def summarise(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Compute the size, 128-bit digest and sketch of each text's shingle set."""

    def build_sketch(shingles: np.ndarray) -> np.ndarray:
        flip_counts = np.bincount(
            (shingles >> np.uint64(32)).astype(np.int64) % num_bits, minlength=num_bits
        )
        return np.packbits(flip_counts & 1).view(np.int64)

    num_bits = 64 * SKETCH_WORDS
    for batch in split_text_batches(batches):
        shingle_sets = _hash_shingles(similarity, batch["text"])
        yield (
            batch.select(["doc_id", "text_hash"])
            .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column(
                "set_digest",
                pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ]
                ),
            )
            .append_column(
                "sketch",
                pa.array(map(build_sketch, shingle_sets), pa.list_(pa.int64())),
            )
        )


def list_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Explode each text into one row per distinct shingle, keeping its ``component`` and ``size``."""
    for batch in split_text_batches(batches):
        shingle_sets = _hash_shingles(similarity, batch["text"])
        rows = batch.drop_columns(["text"]).take(
            np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
        )
        yield rows.append_column(
            "signature", pa.array(np.concatenate(shingle_sets).view(np.int64))
        )


def sign_segments(
    similarity: SimilarityConfig, first: int | None, batches: Batches
) -> Batches:
    """Emit a signature per non-empty segment of each text's bands, optionally limited to the ``first`` segments."""
    for batch in split_text_batches(batches):
        doc_ids, signatures = [], []
        for doc_id, shingles in zip(
            batch["doc_id"].to_pylist(),
            _hash_shingles(similarity, batch["text"]),
            strict=True,
        ):
            for band in similarity.bands(len(shingles)):
                segment_ids, sums = _segment_sums(similarity, shingles, band)
                is_non_empty = np.bincount(segment_ids, minlength=len(sums)) > 0
                doc_ids.append(doc_id)
                signatures.append(_signatures(sums[:first][is_non_empty[:first]], band))
        if signatures:
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(doc_ids, list(map(len, signatures))),
                    "signature": np.concatenate(signatures),
                }
            )


def index_entries(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Emit index entries per text and band: a signature for each full segment and each single-shingle deletion."""
    for batch in split_text_batches(batches):
        parts = []
        for doc_id, shingles in zip(
            batch["doc_id"].to_pylist(),
            _hash_shingles(similarity, batch["text"]),
            strict=True,
        ):
            for band in similarity.bands(len(shingles)):
                segment_ids, sums = _segment_sums(similarity, shingles, band)
                num_entries = len(sums) + len(shingles)
                entries = {
                    "doc_id": np.full(num_entries, doc_id),
                    "size": np.full(num_entries, len(shingles)),
                    "segment": np.concatenate([np.arange(len(sums)), segment_ids]),
                    "signature": _signatures(
                        np.concatenate([sums, sums[segment_ids] - shingles]), band
                    ),
                    "is_whole": np.arange(num_entries) < len(sums),
                }
                parts.append(entries)
        yield pa.record_batch(
            {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
        )


def measure_overlaps(similarity: SimilarityConfig, pairs: Batches) -> Batches:
    """Compute shingle intersection and union sizes for ``text`` and ``partner_text``, comparing words, not hashes."""

    def iter_shingle_sets(texts: pa.Array) -> Iterator[set]:
        for text in texts:
            words = text.as_buffer().to_pybytes().lower().split()
            yield set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(similarity.words, len(words)))
                    ),
                    strict=False,
                )
            )

    for batch in pairs:
        intersection_sizes, union_sizes = [], []
        for left, right in zip(
            iter_shingle_sets(batch["text"]),
            iter_shingle_sets(batch["partner_text"]),
            strict=True,
        ):
            intersection_sizes.append(len(left & right))
            union_sizes.append(len(left) + len(right) - intersection_sizes[-1])
        yield (
            batch.select(["doc_id", "partner_id"])
            .append_column("common", pa.array(intersection_sizes, pa.int64()))
            .append_column("total", pa.array(union_sizes, pa.int64()))
        )


def _hash_shingles(similarity: SimilarityConfig, texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    shingle_sets = []
    for hashes in hash_lowercase_words(texts):
        shingles = hashes
        for offset in range(1, min(similarity.words, len(hashes))):
            shingles = shingles[:-1] * _WORD_HASH_MULTIPLIER + hashes[offset:]
        shingles = np.sort(mix64(shingles))
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def _segment_sums(
    similarity: SimilarityConfig, shingles: np.ndarray, band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's segment id and each segment's additive hash, from which a shingle can be subtracted."""
    num_segments = similarity.segments(band)
    segment_ids = (shingles % np.uint64(num_segments)).astype(np.int64)
    sums = np.arange(num_segments, dtype=np.uint64) * _WORD_HASH_MULTIPLIER
    np.add.at(sums, segment_ids, shingles)
    return segment_ids, sums


def _signatures(sums: np.ndarray, band: int) -> np.ndarray:
    return sums.view(np.int64) & -BANDS | band
