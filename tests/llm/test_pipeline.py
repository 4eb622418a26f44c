"""End-to-end tests for the corpus pipeline. The password is a dummy value."""

import random

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from signalmill.llm.queries import PACKING_TOKENIZER
from signalmill.llm.token_ids import tokenizer_file
from signalmill.scratch import spool
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    rng = random.Random(1)
    clean_texts = {
        doc_id: generate_text(rng, 20_000 if doc_id == 9 else 80)
        for doc_id in range(10)
    }
    texts = clean_texts | {
        10: None,
        11: "",
        12: "404 - 500",
        13: clean_texts[0].replace(" ", "\n "),
        14: f"{clean_texts[1]} and more",
        15: f"{generate_text(rng, 30)} password=correct-horse-battery",
    }
    rows = [
        (doc_id, text, "en" if doc_id % 4 else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs = input_df = documents(
        spark, [*rows, rows[2], (None, clean_texts[3], "en", "a", 1)], DOCUMENTS_SCHEMA
    )

    for (_, stage), extra_ids in zip(
        corpus_pipeline.STAGES[:4], ([13, 14, 15], [14, 15], [15], [15]), strict=True
    ):
        docs = spool(stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes and collect_sorted_rows(
            docs, "doc_id"
        ) == [(doc_id,) for doc_id in [*clean_texts, *extra_ids]]
    expected_texts = clean_texts | {
        15: texts[15].replace("correct-horse-battery", "[SECRET]")
    }
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]

    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    pieces = collect_sorted_rows(
        corpus_pipeline.STAGES[4][1](spark, docs, "unused"), "doc_id", "piece", "ids"
    )
    expected_ids = [
        token_id
        for text in expected_texts.values()
        for token_id in [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    ]
    assert (
        np.frombuffer(b"".join(ids for *_, ids in pieces), "<u2").tolist()
        == expected_ids
    )


def test_empty_corpus_passes_all_stages(spark, tmp_path):
    documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    conditions = {"first": "doc_id > 0", "second": "assert_true(doc_id < 3) IS NULL"}
    executed_stages = []

    def make_stage(name: str):
        def filter_documents(spark, docs, data_dir):
            executed_stages.append(name)
            return docs.filter(conditions[name])

        return name, filter_documents

    def add_documents(*ids: int) -> None:
        documents(spark, [(doc_id, "a") for doc_id in ids]).write.mode(
            "append"
        ).parquet(source_path)

    def run_pipeline() -> list[tuple]:
        return collect_sorted_rows(
            corpus_pipeline.run_with_checkpoints(
                spark, str(tmp_path), str(tmp_path / "out")
            )["second"],
            "doc_id",
        )

    source_path = str(tmp_path / "documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, conditions)))
    add_documents(0, 1, 2, 3)
    with pytest.raises((PySparkException, Py4JJavaError)):
        run_pipeline()
    conditions["second"] = "doc_id > 1"
    assert run_pipeline() == run_pipeline() == [(2,), (3,)] and executed_stages == [
        "first",
        "second",
        "second",
    ]
    add_documents(4)
    assert run_pipeline() == [(2,), (3,), (4,)] and executed_stages[3:] == [
        "first",
        "second",
    ]
