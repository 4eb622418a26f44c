"""A quality classifier based on supervised subword embeddings (after Joulin et al., EACL 2017).

Words, word bigrams and character n-grams are hashed to learned embeddings. A document is represented by the
mean of its embeddings, and a softmax layer converts that into label probabilities.

Training uses stochastic gradient descent in NumPy. In each epoch every task trains the model on its shard of
the examples, and the weights are averaged (McDonald et al., NAACL 2010). Text is never collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from signalmill.llm.documents import prepare_texts
from signalmill.llm.subwords import NULL_BUCKET, Subwords
from signalmill.llm.words import WHITE_SPACE, Words, mix64, split_text_batches
from signalmill.scratch import spool

# Maximum number of labelled documents used for training.
MAX_EXAMPLES = 16_000

_BUCKET_BITS = 17
_DIMENSIONS = 8
_NUM_LABELS = 2
_NGRAM_SIZES = range(2, 5)
# Upweight words and bigrams so that the far more numerous character n-grams do not dominate.
_WORD_WEIGHT = 4
_EPOCHS = 3
_STEPS_PER_SHARD = 2_000
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights, held in one flat array that can be stored with ``numpy.save``."""

    weights: np.ndarray

    @classmethod
    def untrained(cls) -> "QualityModel":
        """Return an initial model that assigns equal probability to both labels."""
        model = cls(
            np.zeros(
                _NUM_LABELS + (_NUM_LABELS + 2**_BUCKET_BITS) * _DIMENSIONS, np.float32
            )
        )
        model.output[:] = np.random.default_rng(0).normal(
            0, _DIMENSIONS**-0.5, model.output.shape
        )
        return model

    @property
    def bias(self) -> np.ndarray:
        return self.weights[:_NUM_LABELS]

    @property
    def output(self) -> np.ndarray:
        return self.weights[_NUM_LABELS : _NUM_LABELS * (1 + _DIMENSIONS)].reshape(
            _DIMENSIONS, _NUM_LABELS
        )

    @property
    def embeddings(self) -> np.ndarray:
        return self.weights[_NUM_LABELS * (1 + _DIMENSIONS) :].reshape(-1, _DIMENSIONS)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train a model to predict ``quality`` from the text of at most ``max_examples`` documents, sampled by id hash.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels. Duplicate rows count once.
    Returns an untrained model if there are no examples.
    """
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = spool(
        prepare_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "text", "label")
    )
    model = QualityModel.untrained()
    num_examples = examples.count()
    if not num_examples:
        return model

    num_shards = math.ceil(num_examples / _STEPS_PER_SHARD)
    passes = math.ceil(_STEPS_PER_SHARD / num_examples)
    for epoch in range(_EPOCHS):
        shuffle_key = xxhash64("doc_id", lit(epoch))
        train_shard = partial(
            _run_sgd, model, _LEARNING_RATE * (1 - epoch / _EPOCHS), passes
        )
        sharded = examples.repartitionById(
            num_shards, pmod(shuffle_key, lit(num_shards)).cast("int")
        ).sortWithinPartitions(shuffle_key)
        results = sharded.mapInArrow(train_shard, "weights binary").collect()
        model = QualityModel(
            sum(np.frombuffer(row.weights, np.float32) for row in results)
            / len(results)
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for every row, including duplicates.

    The score depends only on the text. A text without words has no embeddings to average and scores 0.
    """
    # The layers are linear, so each bucket's embedding can be reduced to its contribution to the log-odds.
    log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    score_partition = partial(
        _score_batches, log_odds, float(model.bias[1] - model.bias[0])
    )
    return (
        prepare_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(score_partition, "doc_id long, score double")
    )


def _extract_features(texts: pa.Array) -> tuple[Subwords, np.ndarray]:
    """Return the character n-grams, and the hash buckets of each word and of its bigram with the previous word."""
    words = Words.split(texts, WHITE_SPACE)
    hashes = words.hashes()
    # Bigrams use the difference of their word hashes, so all immediate word repeats share one informative bucket.
    feature_hashes = np.stack(
        [hashes, mix64(hashes - np.roll(hashes, 1) + np.uint64(1))], axis=1
    )
    buckets = np.maximum(
        feature_hashes >> np.uint64(64 - _BUCKET_BITS), NULL_BUCKET + 1
    ).astype(np.int32)
    buckets[words.bounds[:-1][words.counts > 0], 1] = NULL_BUCKET
    return Subwords.of(words, _NGRAM_SIZES, _BUCKET_BITS), buckets


def _feature_frequencies(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their weighted relative frequencies."""
    subwords, word_buckets = _extract_features(texts)
    words = subwords.words
    for codes, text_buckets in zip(
        words.by_text(words.codes), words.by_text(word_buckets), strict=True
    ):
        text_buckets = text_buckets[text_buckets != NULL_BUCKET]
        ngrams, counts = subwords.bag(codes)
        buckets, inverse = np.unique(
            np.concatenate([ngrams, text_buckets]), return_inverse=True
        )
        totals = np.bincount(
            inverse, np.concatenate([counts, np.full(len(text_buckets), _WORD_WEIGHT)])
        )
        yield buckets, (totals / max(totals.sum(), 1)).astype(np.float32)


def _run_sgd(
    start: QualityModel, rate: float, passes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = QualityModel(start.weights.copy())
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    for batch in split_text_batches(batches):
        examples = list(
            zip(
                _feature_frequencies(batch["text"]),
                batch["label"].to_pylist(),
                strict=True,
            )
        )
        for (buckets, freqs), label in examples * passes:
            vectors = embeddings.take(buckets, axis=0)
            mean = freqs @ vectors
            logits = mean @ output + bias
            error = np.exp(logits - np.logaddexp.reduce(logits))
            error[label] -= 1
            if len(buckets):
                # Scale the update so that the mean moves by the same amount for long and short texts.
                embeddings[buckets] = vectors - np.outer(
                    freqs / (freqs @ freqs), rate * (output @ error)
                )
            # The output layer is updated on every example, so it uses a smaller step size.
            output -= rate / _DIMENSIONS / (1 + mean @ mean) * np.outer(mean, error)
            bias -= rate / _DIMENSIONS * error
    yield pa.record_batch({"weights": [model.weights.tobytes()]})


def _score_batches(
    log_odds: np.ndarray, bias: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    non_null_mask = (np.arange(len(log_odds)) != NULL_BUCKET).astype(np.float32)
    for batch in split_text_batches(batches):
        subwords, word_buckets = _extract_features(batch["text"])
        total, count = (
            subwords.sums(table)
            + _WORD_WEIGHT * subwords.words.sums(table[word_buckets].sum(axis=1))
            for table in (log_odds, non_null_mask)
        )
        score = np.exp(-np.logaddexp(0, -(total / np.maximum(count, 1) + bias))) * (
            count > 0
        )
        # Round off floating-point noise, which depends on the other texts in the batch.
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": score.round(6)})
