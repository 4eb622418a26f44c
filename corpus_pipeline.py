"""Corpus preprocessing pipeline: language ID, exact and near deduplication, secret masking and sequence packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, including extra ones. Rows with a null ``doc_id`` are dropped, and empty input
produces empty output.

To run as a resumable job that checkpoints each stage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from signalmill.llm.exact_dedup import drop_exact_duplicates
from signalmill.llm.jaccard_join import drop_near_duplicates
from signalmill.llm.language_id import filter_by_language
from signalmill.llm.language_model import fit_language_model
from signalmill.llm.packing import split_into_pieces, pack_pieces
from signalmill.llm.queries import PACKING_TOKENIZER, read_table
from signalmill.llm.secret_scan import mask_secrets
from signalmill.llm.token_ids import tokenizer_file
from signalmill.scratch import spool
from signalmill.session import build_session
from signalmill.sources.tables import Table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language appears anywhere in the ``lang`` column, deduplicated by id.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` or ``source`` is allowed.
    """
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping one row with the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` from the masked text. No rows are dropped, and null text stays null."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its 16-bit token ids and position. Empty text yields one EOS token."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer_file(PACKING_TOKENIZER), id_bytes=2)
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage to a table under ``output_dir`` and return them by stage name.

    A stage is complete once its output is fully written, and a rerun resumes after the last complete stage.
    All stages rerun if the input file paths change. Files overwritten in place are not detected.
    """
    docs = read_table(spark, data_dir, "documents")
    stage_outputs = {}
    lineage = {
        "files": hashlib.sha256(
            "\n".join(sorted(docs.inputFiles())).encode()
        ).hexdigest()
    }
    for name, stage in STAGES:
        table = Table(spark, f"{output_dir}/{name}")
        if table.notes() != lineage:
            table.replace(stage(spark, docs, data_dir), lineage)
        docs = stage_outputs[name] = table.read()
        lineage = lineage | {name: table.version()}
    return stage_outputs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir",
        help="where each stage is kept; use it again to resume a stopped run",
    )
    args = parser.parse_args()
    for name, df in run_with_checkpoints(
        build_session(), args.data_dir, args.output_dir
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
