"""Licence detection using an exact containment join of text blocks and templates (after Xiao et al., WWW 2008).

Tokens are word bigrams. Blocks are overlapping windows, sized so that a notice up to twice the length of the
longest template fits entirely within one, regardless of line breaks. A block matches a template if the
fraction of the template's tokens it contains meets the containment threshold.

The join uses prefix filtering. Tokens are sorted by corpus-wide block frequency, rarest first, and a match must
contain a token from the template's short prefix. This prunes the many blocks with only common tokens like "of the".
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_sort,
    broadcast,
    expr,
    lit,
    size,
    transform,
)

from signalmill.frames import create_literal_df
from signalmill.llm.documents import prepare_texts
from signalmill.llm.license_templates import PHRASES, TEMPLATES
from signalmill.llm.words import NOT_ALPHANUMERIC, Words, split_text_batches
from signalmill.scratch import spool

CONTAINMENT_PERCENT = 90

_TEXT_KEY = ["doc_id", "text_hash"]
_SCAN_SCHEMA = (
    "doc_id long, text_hash long, n_words long, phrases array<struct<word: long, label: string>>,"
    " blocks array<struct<word: long, tokens: array<int>>>"
)
_PHRASES_TYPE = pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()}))
_BLOCKS_TYPE = pa.list_(pa.struct({"word": pa.int64(), "tokens": pa.list_(pa.int32())}))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases`` and ``notices`` for every input row, including duplicates.

    ``phrases`` lists each phrase occurrence with its zero-based starting ``word`` index and ``label``.
    ``notices`` lists each block containing at least ``percent`` of a template, with the block's starting ``word``
    index, ``label`` and ``containment``. Tied templates are all included. Both lists are sorted, and are empty
    for null or empty text. Words are split on non-alphanumeric ASCII characters, and only A-Z is lowercased.
    """
    reader = _Reader.of(templates, phrases)
    scanned_df = spool(prepare_texts(docs).mapInArrow(reader.read, _SCAN_SCHEMA))
    notices_df = (
        _match_templates(
            scanned_df.selectExpr(*_TEXT_KEY, "inline(blocks)"), reader, percent
        )
        .groupBy(_TEXT_KEY)
        .agg(
            expr("array_sort(collect_set(struct(word, label, containment))) AS notices")
        )
    )
    return scanned_df.join(notices_df, _TEXT_KEY, "left").selectExpr(
        "doc_id", "n_words", "phrases", "coalesce(notices, array()) AS notices"
    )


def _match_templates(blocks: DataFrame, reader: "_Reader", percent: int) -> DataFrame:
    """Join blocks to the templates they contain. Collected and broadcast data scales only with the templates."""
    block_counts = dict(
        blocks.selectExpr("explode(tokens) AS token").groupBy("token").count().collect()
    )
    ranks = np.argsort(
        sorted(range(len(reader.tokens)), key=lambda token: block_counts.get(token, 0))
    ).tolist()

    prefix_rows = []
    for label, tokens in reader.templates:
        ranked = sorted(ranks[token] for token in tokens)
        min_overlap = max(1, -(-len(ranked) * percent // 100))
        prefix_rows += [
            (ranked[pos], pos, min_overlap, label, ranked)
            for pos in range(len(ranked) - min_overlap + 1)
        ]
    min_size = min((min_overlap for _, _, min_overlap, _, _ in prefix_rows), default=1)
    prefix_index_df = create_literal_df(
        blocks.sparkSession,
        prefix_rows,
        "token int, template_at int, needed int, label string, template array<int>",
    )

    return (
        blocks.filter(size("tokens") >= min_size)
        .withColumn(
            "tokens",
            array_sort(
                transform("tokens", lambda token: lit(ranks).cast("array<int>")[token])
            ),
        )
        .selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, size(tokens) - {min_size} + 1)) AS (block_at, token)",
        )
        .join(broadcast(prefix_index_df), "token")
        .filter("size(tokens) >= needed")
        .filter(
            "least(size(tokens) - block_at, size(template) - template_at) >= needed"
        )
        .withColumn("common", array_intersect("template", "tokens"))
        .filter("size(common) >= needed AND token = array_min(common)")
        .selectExpr(
            *_TEXT_KEY, "word", "label", "size(common) / size(template) AS containment"
        )
    )


@dataclass(frozen=True)
class _Reader:
    """Extracts a text's phrase matches and, for each block, the tokens that occur in any template."""

    vocabulary: pa.Array
    tokens: dict[tuple[int, int], int]
    templates: list[tuple[str, set[int]]]
    phrases: dict[tuple[int, int], list[tuple[list[int], str]]]
    stride: int

    @classmethod
    def of(
        cls, templates: Mapping[str, Sequence[str]], phrases: Mapping[str, str]
    ) -> "_Reader":
        labelled = [
            (text, label) for label, texts in templates.items() for text in texts
        ]
        texts = pa.array([*(text for text, _ in labelled), *phrases], pa.string())
        words = Words.split(texts, NOT_ALPHANUMERIC, lower=True)
        if not labelled or words.counts.min() < 2:
            raise ValueError(
                "a template is needed, and every template and phrase must have two words or more"
            )
        encoded_texts = [codes.tolist() for codes in words.by_text(words.codes)]

        tokens = {}
        token_sets = []
        phrase_index = defaultdict(list)
        for (_, label), codes in zip(labelled, encoded_texts, strict=False):
            token_sets.append(
                (
                    label,
                    {
                        tokens.setdefault(bigram, len(tokens))
                        for bigram in pairwise(codes)
                    },
                )
            )
        for label, codes in zip(
            phrases.values(), encoded_texts[len(labelled) :], strict=True
        ):
            phrase_index[codes[0], codes[1]].append((codes, label))
        return cls(
            words.distinct,
            tokens,
            token_sets,
            dict(phrase_index),
            2 * int(words.counts[: len(labelled)].max()),
        )

    def read(self, batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words.split(batch["text"], NOT_ALPHANUMERIC, lower=True)
            vocab_ids = (
                pc.index_in(words.distinct, self.vocabulary).fill_null(-1).to_numpy()
            )
            phrases, blocks = zip(
                *map(self._read_text, words.by_text(vocab_ids[words.codes])),
                strict=True,
            )
            yield (
                batch.select(_TEXT_KEY)
                .append_column("n_words", pa.array(words.counts))
                .append_column("phrases", pa.array(phrases, _PHRASES_TYPE))
                .append_column("blocks", pa.array(blocks, _BLOCKS_TYPE))
            )

    def _read_text(self, codes: np.ndarray) -> tuple[list, list]:
        positions = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        phrases, blocks = [], defaultdict(set)
        for pos, first, second in zip(
            positions.tolist(),
            codes[positions].tolist(),
            codes[positions + 1].tolist(),
            strict=True,
        ):
            for phrase, label in self.phrases.get((first, second), ()):
                if codes[pos : pos + len(phrase)].tolist() == phrase:
                    phrases.append((pos, label))
            if (token := self.tokens.get((first, second))) is not None:
                start = pos - pos % self.stride
                blocks[start].add(token)
                blocks[max(start - self.stride, 0)].add(token)
        return sorted(phrases), [
            (start, list(tokens)) for start, tokens in blocks.items()
        ]
