"""Bayesian language identification from four kinds of evidence.

- The text provides a likelihood for each language.
- Other texts from the same host provide a prior. Sparse hosts are smoothed towards their domain, domains
  towards their top-level domain (TLD), and TLDs towards the whole corpus.
- A declared language is weighted by how reliable such declarations are across the corpus.

The likelihood dominates for long texts. The other evidence disambiguates short ones.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from signalmill.llm.documents import select_documents, sanitise_text
from signalmill.llm.language_model import UNDETERMINED, LanguageModel, with_likelihoods
from signalmill.llm.web import (
    extract_declared_language,
    extract_domain,
    extract_host,
    normalise_host,
    extract_tld,
    extract_visible_text,
)
from signalmill.operators.skew import look_up
from signalmill.scratch import spool

MIN_CONFIDENCE = 0.5

# Weight of the parent level's estimate, as a pseudo-count of texts.
_SMOOTHING = 5.0
# Prior probability that a declared language is correct, before observing the corpus.
_DECLARED_RELIABILITY = 0.9
# Keeps every prior positive so that a host can never rule out a language.
_SMALLEST_PRIOR = 1e-4


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``source`` as ``host`` and a null ``declared`` for documents with a non-null id."""
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "text", "source AS host", "CAST(NULL AS string) AS declared"
    )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, visible ``text``, ``host`` and ``declared`` language for web pages with a non-null id."""
    html = col("html")
    return pages.filter("page_id IS NOT NULL").select(
        "page_id",
        extract_visible_text(html).alias("text"),
        extract_host(col("url")).alias("host"),
        extract_declared_language(html).alias("declared"),
    )


def identify_languages(
    evidence: DataFrame,
    model: LanguageModel,
    keys: Sequence[str] = ("doc_id",),
    wanted: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return ``keys``, ``language``, ``confidence``, ``text_language`` and ``accepted`` per row, keeping duplicates.

    ``text_language`` is predicted from the text alone. Text that is null, has no letters or resembles no known
    language is labelled ``und``; ties resolve to ``und`` first, then alphabetically. A row is accepted if its language
    is in ``wanted`` (default: any known language) with at least ``min_confidence``. Rows without a host are grouped
    as a single host. Null or unknown declared languages are ignored.
    """
    num_langs = len(model.languages)
    languages = lit(model.languages)
    rows = evidence.select(
        struct(*keys).alias("key"),
        sanitise_text(col("text")).alias("text"),
        normalise_host(coalesce("host", lit(""))).alias("host"),
        greatest(array_position(languages, col("declared")) - 1, lit(0)).alias(
            "declared"
        ),
    )
    rows = spool(with_likelihoods(rows, model)).withColumn(
        "vote", expr("transform(likelihoods, p -> p * int(has_letters))")
    )
    corpus_prior, declared_factors = _estimate_priors(rows, num_langs)

    prior = lit(corpus_prior.tolist())
    for level in ("suffix", "domain", "host"):
        # Leave-one-out: subtract the text's own vote to avoid double counting.
        other_votes = zip_with(
            f"{level}_votes", "vote", lambda total, own: greatest(total - own, lit(0.0))
        )
        prior = _normalise_weights(
            zip_with(
                other_votes, prior, lambda votes, parent: votes + _SMOOTHING * parent
            )
        )
    factor_idx = (
        array_position(lit(list(declared_factors)), col("declared")).cast("int") - 1
    )
    row_factors = F.slice(
        lit(np.concatenate(list(declared_factors.values()))),
        factor_idx * num_langs + 1,
        num_langs,
    )
    adjusted_prior = zip_with(
        prior, row_factors, lambda p, factor: (p + _SMALLEST_PRIOR) * factor
    )
    posterior = _normalise_weights(
        zip_with(adjusted_prior, "likelihoods", lambda p, likelihood: p * likelihood)
    )

    def predict_language(scores_col: str) -> Column:
        argmax = array_position(scores_col, array_max(scores_col)).cast("int")
        return when(col("has_letters"), element_at(languages, argmax)).otherwise(
            UNDETERMINED
        )

    is_target_language = col("language").isin(
        *(model.languages[1:] if wanted is None else wanted)
    )
    return (
        look_up(rows, _votes_by_host(rows, num_langs), "host", spread_by="key")
        .withColumn("posterior", posterior)
        .select(
            "key.*",
            predict_language("posterior").alias("language"),
            when(col("has_letters"), array_max("posterior"))
            .otherwise(0.0)
            .alias("confidence"),
            predict_language("likelihoods").alias("text_language"),
        )
        .withColumn(
            "accepted", is_target_language & (col("confidence") >= min_confidence)
        )
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per accepted document, preserving all columns. A model with no known languages accepts all."""
    if model.languages == [UNDETERMINED]:
        return select_documents(docs, docs)
    return select_documents(
        docs,
        identify_languages(
            extract_document_evidence(docs), model, wanted=wanted
        ).filter("accepted"),
    )


def _elementwise_sum(column: str, length: int) -> Column:
    return array(*(F.sum(col(column)[i]) for i in range(length)))


def _normalise_weights(weights: Column) -> Column:
    """Scale the weights to sum to 1. Binding them to a lambda argument stops Spark from recomputing them."""

    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(values, lambda x: x / total),
        )

    return transform(array(weights), divide_by_sum)[0]


def _estimate_priors(
    rows: DataFrame, num_langs: int
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return the corpus-wide language prior and its adjustment factors for each declared language."""
    # Compute factors only for observed declarations; covering all would be quadratic in the number of languages.
    totals = {0: [0.0] * num_langs} | dict(
        rows.groupBy("declared").agg(_elementwise_sum("vote", num_langs)).collect()
    )
    votes = np.array(list(totals.values()))
    is_declared = np.equal.outer(list(totals), range(num_langs))
    corpus_prior = (votes.sum(axis=0) + 1) / (votes.sum() + num_langs)
    smoothed = votes + _SMOOTHING * (
        _DECLARED_RELIABILITY * is_declared + (1 - _DECLARED_RELIABILITY) * corpus_prior
    )
    factors = smoothed / smoothed.sum(axis=1, keepdims=True) / corpus_prior
    factors[0] = 1
    return corpus_prior, dict(zip(totals, factors, strict=True))


def _votes_by_host(rows: DataFrame, num_langs: int) -> DataFrame:
    """Return each host's language vote totals at the host, domain and TLD levels."""
    hosts = spool(
        rows.groupBy("host")
        .agg(_elementwise_sum("vote", num_langs).alias("host_votes"))
        .withColumn("domain", extract_domain(col("host")))
    )
    domains = hosts.groupBy("domain").agg(
        _elementwise_sum("host_votes", num_langs).alias("domain_votes")
    )
    domains = spool(domains.withColumn("suffix", extract_tld(col("domain"))))
    tlds = domains.groupBy("suffix").agg(
        _elementwise_sum("domain_votes", num_langs).alias("suffix_votes")
    )
    return look_up(
        hosts,
        look_up(domains, tlds, "suffix", spread_by="domain"),
        "domain",
        spread_by="host",
    )
