"""Tests for exact deduplication, the perfect hash function and the dedup index."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, sha2, size, unhex

from signalmill.llm import exact_dedup
from signalmill.llm.documents import select_documents
from signalmill.llm.exact_dedup import (
    build_dedup_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_exact_duplicates_within,
)
from signalmill.llm.perfect_hash import PerfectHash
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents


@pytest.mark.parametrize("count", [1, 2, 3, 20_000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys, unknown_keys = np.random.default_rng(count).integers(
        2**64, size=(2, count, 4), dtype=np.uint64
    )
    keys[:, :3] = 0
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert (
        perfect_hash.slots(unknown_keys).max() < count
        and len(perfect_hash.bits) < 8 + count / 2
    )


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", "A", "é", " ", "\t", "\r\n", "\v", "\xa0"], k=3))
        for _ in range(400)
    ]
    texts += [None, "", None, "long " * 300_000, "long\n" * 300_000, *["hot"] * 200]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True),
        (2**62, "hot"),
        (2**62, "hot"),
        (-(2**62), "a"),
    ]
    normalised = [
        (doc_id, re.sub(r"[ \t-\r]+", " ", text or "")) for doc_id, text in rows
    ]
    expected = []
    for doc_id, text in normalised:
        group = [other_id for other_id, other_text in normalised if other_text == text]
        expected.append(
            (
                doc_id,
                min(group),
                len(group),
                doc_id == min(group),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(
        find_exact_duplicates_within(documents(spark, [*rows, (None, "hot")]))
    ) == sorted(expected)


def test_incremental_index_update_preserves_canonical_ids(spark, tmp_path):
    initial_index = build_dedup_index(
        documents(spark, [(100 + n, str(n)) for n in range(60)]), keys_per_shard=7
    )
    initial_index.write.parquet(str(tmp_path / "index"))
    index = build_dedup_index(
        documents(spark, [(50, "0"), (51, "later")]),
        spark.read.parquet(str(tmp_path / "index")),
        20,
    )
    assert index.count() == 4 and index.agg(F.sum(size("digests"))).first()[0] == 61
    batch_df = documents(
        spark,
        [
            (1, "0"),
            (2, "later"),
            (4, "new"),
            (3, "new"),
            *((10 + n, str(n)) for n in range(1, 30)),
        ],
    )
    expected = [
        (1, 100),
        (2, 51),
        (3, 3),
        (4, 3),
        *((10 + n, 100 + n) for n in range(1, 30)),
    ]
    assert (
        collect_sorted_rows(
            find_exact_duplicates(batch_df, index, keys_per_shard=3),
            "doc_id",
            "keep_id",
        )
        == expected
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_digest",
        lambda text: unhex(sha2(length(text).cast("string"), 256)),
    )
    groups_df = find_exact_duplicates_within(
        documents(spark, enumerate(["aa", "bb", "aa", "bb", "cc", "x", "y"]))
    )
    assert collect_sorted_rows(groups_df, "keep_id", "group_size") == [
        (0, 2),
        (0, 2),
        (1, 2),
        (1, 2),
        (4, 1),
        (5, 1),
        (6, 1),
    ]


def test_deduplicates_repeated_rows_and_preserves_columns(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "a"), (3, None)])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted_rows(
        deduped_df, "doc_id", "kept"
    ) == [(1, "extra"), (3, "extra")]


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_selected_duplicate_is_independent_of_input_order(spark, sources):
    docs = documents(
        spark,
        [(1, "same", source) for source in sources],
        "doc_id long, text string, source string",
    )
    assert collect_sorted_rows(select_documents(docs, docs), "source") == [("c",)]
