"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each function takes ``(spark, data_dir)``. The directory holds ``documents``, ``labels``, ``pages`` and
``embeddings``, each as ``<name>.parquet``. Tokenizers are loaded from ``tokenizer_dir`` or ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from signalmill.llm import sentence_pieces
from signalmill.llm.exact_dedup import find_exact_duplicates_within
from signalmill.llm.jaccard_join import near_duplicate_groups
from signalmill.llm.language_id import (
    extract_document_evidence,
    extract_page_evidence,
    identify_languages,
)
from signalmill.llm.language_model import fit_language_model
from signalmill.llm.license_scan import scan_licenses
from signalmill.llm.link_graph import site_links
from signalmill.llm.packing import split_into_pieces, pack_pieces
from signalmill.llm.quality import fit_quality_model, score_quality
from signalmill.llm.secret_scan import RANDOM, scan_secrets
from signalmill.llm.token_ids import tokenizer_file
from signalmill.llm.top_k_search import quantize, top_k_search
from signalmill.llm.url_filter import filter_urls, seeds_by_name
from signalmill.scratch import spool

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.7

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Site name patterns that select the trusted and distrusted seed sites.
TRUSTED_SUFFIXES = ("edu", "gov", "org")
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product of every hundredth embedding, excluding itself."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-rule matches only."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    fixed_rule_spans = f"filter(spans, s -> s.kind != '{RANDOM}')"
    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("assign", "access", "hex")
        ),
        f"sha2({format_spans_sql(fixed_rule_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates_within(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences that each document names or quotes. ``score`` is the highest notice containment, or 0."""

    def format_labels_sql(labels: str) -> str:
        return f"array_join(array_sort(array_distinct({labels})), ',')"

    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        f"{format_labels_sql('phrases.label')} AS base_labels",
        f"{format_labels_sql('concat(phrases.label, notices.label)')} AS labels",
        "coalesce(array_max(notices.containment), 0D) AS score",
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    model_file = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), model_file
    )
    return sentence_pieces.decode(encoded, model_file).selectExpr(
        "doc_id",
        "chunks",
        "bigint(size(ids)) AS n_ids",
        "ids",
        "xxhash64(text) = text_hash AS round_trip",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, with the URL rule or site reputation that decided it."""
    pages = read_table(spark, data_dir, "pages").filter("page_id IS NOT NULL")
    links = spool(site_links(pages))
    return filter_urls(
        pages,
        URL_RULES,
        seeds_by_name(pages, TRUSTED_SUFFIXES, BLOCKED_WORDS, links),
        links=links,
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The labels of a quarter of the ids are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page. Each row has either a ``doc_id`` or a ``page_id``.

    The documents' ``lang`` column is used only to train the text model, not as evidence at prediction time.
    """
    docs = read_table(spark, data_dir, "documents")
    page_evidence = extract_page_evidence(read_table(spark, data_dir, "pages"))
    evidence = extract_document_evidence(docs).unionByName(
        page_evidence, allowMissingColumns=True
    )
    return identify_languages(
        evidence, fit_language_model(docs), keys=("doc_id", "page_id")
    )
