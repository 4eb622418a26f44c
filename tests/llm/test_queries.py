"""Tests for the built-in corpus queries on generated and empty tables."""

import subprocess
import sys
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from signalmill.llm import (
    packing,
    quality,
    queries,
    queries_sql,
    sentence_pieces,
    shingles,
)
from signalmill.llm.token_ids import tokenizer_file
from tests.comparing import assert_same_table, run_sql

QUERY_NAMES = (
    "jaccard_groups nearest_vectors exact_dedup secret_findings license_findings piece_ids packed_pieces url_verdicts"
    " quality_scores languages"
).split()


def run_all(spark, data_dir: str) -> dict:
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                QUERY_NAMES,
                pool.map(
                    lambda name: getattr(queries, name)(spark, data_dir).toArrow(),
                    QUERY_NAMES,
                ),
                strict=True,
            )
        )


@pytest.fixture(scope="module")
def results(spark, datasets):
    return run_all(spark, datasets["sf0.01"])


@pytest.fixture(scope="module")
def docs(datasets) -> pd.DataFrame:
    return pd.read_parquet(f"{datasets['sf0.01']}/documents.parquet").set_index(
        "doc_id"
    )


@pytest.mark.parametrize("name", QUERY_NAMES[:3])
def test_query_matches_reference_sql(results, datasets, name):
    assert_same_table(
        results[name], run_sql(getattr(queries_sql, name.upper()), datasets["sf0.01"])
    )


def test_empty_tables_return_empty_results_with_same_columns(
    spark, results, datasets, tmp_path
):
    for table in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(f"{datasets['sf0.01']}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    for name, empty_result in run_all(spark, str(tmp_path)).items():
        assert (len(empty_result), empty_result.column_names) == (
            0,
            results[name].column_names,
        )


def test_prose_has_no_false_positives_and_named_licenses_are_detected(results, docs):
    secrets, licenses = (
        results[name].to_pandas().join(docs, on="doc_id")
        for name in ("secret_findings", "license_findings")
    )
    assert len(secrets) == len(licenses) == len(docs)
    assert (
        (secrets.spans != "")
        == (secrets.n_assign + secrets.n_access + secrets.n_hex > 0)
    ).all()
    assert (
        (licenses.score > 0) == licenses.text.str.contains("Licens|All rights reserved")
    ).all()


def test_piece_ids_match_sentencepiece_and_round_trip(results, docs):
    actual = results["piece_ids"].sort_by("doc_id")
    processor = SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_MODEL))
    assert actual["ids"].to_pylist() == processor.encode(
        docs.sort_index().text.tolist()
    )
    assert (
        all(actual["round_trip"].to_pylist()) and max(actual["chunks"].to_pylist()) > 1
    )


def test_packing_is_near_optimal_and_checksums_match_token_ids(results, docs):
    pieces = results["packed_pieces"].to_pandas()
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    assert pieces.sequence_id.nunique() <= pieces.length.sum() / 2048 + 2
    ids = docs.text.map(
        lambda text: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
    )
    assert pieces.length.sum() == ids.map(len).sum()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces.itertuples()
    )


def test_quality_is_predicted_for_held_out_documents(results, datasets):
    scores = (
        results["quality_scores"]
        .to_pandas()
        .merge(pd.read_parquet(f"{datasets['sf0.01']}/labels.parquet"))
    )
    assert (
        scores.held_out
        == [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id]
    ).all()
    assert (scores.predicted == scores.quality)[scores.held_out].mean() > 0.97


def test_predicted_languages_match_labels(results, docs):
    predictions = (
        results["languages"].to_pandas().dropna(subset="doc_id").join(docs, on="doc_id")
    )
    assert (
        len(predictions) == len(docs)
        and (predictions.language == predictions.lang).mean() > 0.99
        and predictions.accepted.all()
    )


def test_task_functions_unpickle_without_package_installed():
    pickled_tasks = cloudpickle.dumps(
        [
            shingles.index_entries,
            packing._tokenise_and_split,
            quality._run_sgd,
            sentence_pieces._transfer_matrices,
        ]
    )
    load_script = "import pickle, sys; sys.modules['signalmill'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_tasks,
        check=True,
        timeout=120,
    )
