"""Language identification using naive Bayes over hashed character n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, lit, pmod, xxhash64

from signalmill.llm.documents import sanitise_text
from signalmill.llm.subwords import NULL_BUCKET, Subwords
from signalmill.llm.words import NOT_LETTERS, Words, split_text_batches

UNDETERMINED = "und"

# Approximate cap on the number of labelled documents sampled per language.
EXAMPLES_PER_LANGUAGE = 5_000

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_NGRAM_SIZES = range(1, 4)
# Smoothing weight: the fraction of each language's n-grams assumed to be noise, such as names and typos.
_NOISE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by language and hash bucket. The first language, ``und``, has a uniform distribution.

    ``und`` scores highest for text unlike the training data, such as text in an unseen script.
    """

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Fit the model on n-gram counts from documents with a non-null, non-empty ``lang``, sampled by id hash.

    Every label is fitted, however rare, and adds 256 KB to the model.
    """
    labelled_df = docs.filter(
        col("doc_id").isNotNull() & ~col("lang").isin("", UNDETERMINED)
    )
    doc_counts = dict(labelled_df.groupBy("lang").count().collect())
    languages = [UNDETERMINED, *sorted(doc_counts)]

    lang_id = array_position(lit(languages), col("lang")).cast("int") - 1
    doc_count = get(
        lit([float(doc_counts.get(language, 1)) for language in languages]), lang_id
    )
    is_sampled = (
        pmod(xxhash64("doc_id"), doc_count.cast("long")) < examples_per_language
    )
    sample_df = labelled_df.filter(is_sampled).select(
        lang_id.alias("language"), sanitise_text(col("text")).alias("text")
    )
    counts_df = (
        sample_df.mapInArrow(
            partial(_count_ngrams, len(languages)),
            "language long, bucket long, count double",
        )
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("language")
        .agg(expr("collect_list(struct(bucket, count)) AS cells"))
        .selectExpr("language", "cells.bucket", "cells.count")
    )
    counts = np.zeros((len(languages), _BUCKETS))
    for language, buckets, bucket_counts in zip(
        *counts_df.toArrow().columns, strict=True
    ):
        counts[language.as_py(), buckets.values.to_numpy()] = (
            bucket_counts.values.to_numpy()
        )

    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    probabilities[0] = 1 / _BUCKETS
    log_probabilities = np.log((1 - _NOISE) * probabilities + _NOISE / _BUCKETS).astype(
        np.float32
    )
    log_probabilities[:, NULL_BUCKET] = 0
    return LanguageModel(languages, log_probabilities)


def with_likelihoods(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``has_letters`` and per-language ``likelihoods``, normalised to sum to 1."""
    base_ddl = df.drop("text").schema.toDDL()
    return df.mapInArrow(
        partial(_compute_likelihoods, model),
        f"{base_ddl}, has_letters boolean, likelihoods array<double>",
    )


def _extract_subwords(texts: pa.Array) -> Subwords:
    words = Words.split(texts, NOT_LETTERS, lower=True)
    return Subwords.of(
        Words(pc.utf8_lower(words.distinct), words.codes, words.bounds),
        _NGRAM_SIZES,
        _BUCKET_BITS,
    )


def _count_ngrams(
    languages: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((languages, _BUCKETS))
    for batch in split_text_batches(batches):
        subwords = _extract_subwords(batch["text"])
        word_languages = np.repeat(batch["language"].to_numpy(), subwords.words.counts)
        for language in batch["language"].unique().to_pylist():
            counts[language] += np.bincount(
                *subwords.bag(subwords.words.codes[word_languages == language]),
                _BUCKETS,
            )
    language, bucket = map(np.ascontiguousarray, np.nonzero(counts))
    yield pa.record_batch(
        {"language": language, "bucket": bucket, "count": counts[language, bucket]}
    )


def _compute_likelihoods(
    model: LanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        subwords = _extract_subwords(batch["text"])
        # Each character appears in sum(_NGRAM_SIZES) n-grams, so divide to count its evidence only once.
        scores = np.stack(
            [subwords.sums(table) for table in model.log_probabilities], axis=1
        ) / sum(_NGRAM_SIZES)
        probs = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        likelihoods = pa.ListArray.from_arrays(
            np.arange(0, probs.size + 1, probs.shape[1], np.int32), probs.ravel()
        )
        yield (
            batch.drop_columns(["text"])
            .append_column("has_letters", pa.array(subwords.words.counts > 0))
            .append_column("likelihoods", likelihoods)
        )
