"""Exact deduplication against historical documents, using a minimal perfect hash index of their digests.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space.
The index is an ordinary DataFrame that can be persisted. Each row is one shard: a perfect hash function plus,
for each slot, the full SHA-256 digest and the canonical document id (``winner``).

Lookups are deduplicated by digest, so a text with a billion copies needs only one probe.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from signalmill.llm.documents import select_documents, prepare_texts
from signalmill.llm.perfect_hash import PerfectHash
from signalmill.operators.skew import look_up
from signalmill.scratch import spool

# Upper bound on the average number of digests that a task indexes or probes at a time.
KEYS_PER_SHARD = 50_000

_DIGEST_BYTES = 32
_SHARD = "shard int, level_sizes array<long>, bits binary, digests array<binary>, winners array<long>"


def build_dedup_index(
    history: DataFrame,
    earlier: DataFrame | None = None,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Index the distinct texts of ``history``, using each text's smallest ``doc_id`` as its canonical id.

    Entries from an ``earlier`` index are merged in and keep their existing canonical ids.
    """
    entries = (
        _normalise_documents(history)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("winner"))
    )
    if earlier is not None:
        existing = earlier.selectExpr(
            "inline(arrays_zip(digests, winners)) AS (digest, earlier_winner)"
        )
        entries = entries.join(existing, "digest", "full").selectExpr(
            "digest", "coalesce(earlier_winner, winner) AS winner"
        )
    entries = spool(entries)
    num_shards = max(1, math.ceil(entries.count() / keys_per_shard))
    by_shard = entries.withColumn("shard", _shard_of("digest", num_shards)).groupBy(
        "shard"
    )
    return spool(
        by_shard.applyInArrow(_build_shard, _SHARD).withColumn(
            "shards", lit(num_shards)
        )
    )


def find_exact_duplicates(
    docs: DataFrame,
    index: DataFrame,
    history: DataFrame | None = None,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id``, the canonical ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts found in the index use the canonical id stored there. The remaining rows are grouped by text and use
    the group's smallest id. Each duplicate is then compared byte for byte with its canonical document from
    ``docs`` or ``history``; if that document is in neither, the match relies on the full digest alone.

    ``group_size`` counts rows of ``docs``. Repeated rows are each counted and returned with the same result.
    Null and empty texts form one group. Whitespace-only text is not considered empty.
    """
    rows = spool(_normalise_documents(docs).select("doc_id", "digest"))
    groups = spool(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    keep_ids = _probe_index(groups, index, keys_per_shard).selectExpr(
        "digest", "coalesce(winner, first_id) AS keep_id"
    )
    candidates = spool(look_up(rows, keep_ids, "digest", spread_by="doc_id"))

    texts = (
        prepare_texts(docs)
        if history is None
        else prepare_texts(docs).unionByName(prepare_texts(history))
    )
    verified = spool(
        candidates.join(
            _find_hash_collisions(candidates, texts), ["doc_id", "digest"], "left"
        ).selectExpr("doc_id", "digest", "coalesce(own_keep_id, keep_id) AS keep_id")
    )
    group_sizes = verified.groupBy("digest", "keep_id").agg(
        count("*").alias("group_size")
    )
    return look_up(
        verified, group_sizes, ["digest", "keep_id"], spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def find_exact_duplicates_within(docs: DataFrame) -> DataFrame:
    """Run :func:`find_exact_duplicates` without a stored index, keeping the smallest id for each text.

    The lower half of the id range is indexed as history, and all rows are looked up in that index.
    """
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    midpoint = 0 if min_id is None else (min_id + max_id) // 2
    return find_exact_duplicates(
        docs, build_dedup_index(docs.filter(col("doc_id") <= midpoint))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per canonical document, preserving all columns."""
    return select_documents(docs, find_exact_duplicates_within(docs).filter("kept"))


def _digest(text: str) -> Column:
    return unhex(sha2(text, 256))


def _normalise_documents(docs: DataFrame) -> DataFrame:
    # The pattern skips single spaces, which are by far the most common case and need no replacement.
    text = regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return (
        prepare_texts(docs)
        .select("doc_id", text.alias("text"))
        .withColumn("digest", _digest("text"))
    )


def _shard_of(column: str, num_shards: int) -> Column:
    return pmod(xxhash64(column), lit(num_shards)).cast("int")


def _probe_index(groups: DataFrame, index: DataFrame, keys_per_shard: int) -> DataFrame:
    """Add each digest's ``winner`` from the index, or null. A small index is replicated to spread the probe load."""
    num_shards = index.agg(F.max("shards")).first()[0] or 1
    num_replicas = max(1, math.ceil(groups.count() / (num_shards * keys_per_shard)))
    probes = groups.withColumns(
        {
            "shard": _shard_of("digest", num_shards),
            "copy": _shard_of("first_id", num_replicas),
        }
    )
    replicated_index = index.selectExpr(
        "*", f"explode(sequence(0, {num_replicas - 1})) AS copy"
    )
    cogrouped = probes.groupBy("shard", "copy").cogroup(
        replicated_index.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        _probe_shard, "digest binary, first_id long, winner long"
    )


def _find_hash_collisions(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return rows that match their canonical document by digest but not by text, with a corrected ``own_keep_id``."""
    duplicates = candidates.filter("doc_id != keep_id").distinct()
    doc_ids = duplicates.selectExpr(
        "explode(array(doc_id, keep_id)) AS doc_id"
    ).distinct()
    texts = spool(
        _normalise_documents(texts.join(doc_ids, "doc_id", "left_semi")).dropDuplicates(
            ["doc_id", "digest"]
        )
    )
    canonical = texts.selectExpr("doc_id AS keep_id", "digest", "text AS winner_text")
    pairs = look_up(
        duplicates.join(texts, ["doc_id", "digest"]),
        canonical,
        ["keep_id", "digest"],
        spread_by="doc_id",
    )
    collisions = spool(
        pairs.filter("text != winner_text").select("doc_id", "digest", "text")
    )
    corrected_ids = collisions.groupBy("text").agg(F.min("doc_id").alias("own_keep_id"))
    return look_up(collisions, corrected_ids, "text", spread_by="doc_id").drop("text")


def _to_uint64_words(digests: pa.Array) -> np.ndarray:
    data = b"".join(digests.to_numpy(zero_copy_only=False))
    return np.frombuffer(data, "<u8").reshape(-1, _DIGEST_BYTES // 8)


def _build_shard(slots: pa.Table) -> pa.Table:
    keys = _to_uint64_words(slots["digest"].combine_chunks())
    perfect_hash = PerfectHash.over(keys)
    sorted_entries = slots.take(np.argsort(perfect_hash.slots(keys)))
    return pa.table(
        {
            "shard": slots["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": pa.ListArray.from_arrays(
                [0, len(sorted_entries)], sorted_entries["digest"].combine_chunks()
            ),
            "winners": pa.ListArray.from_arrays(
                [0, len(sorted_entries)], sorted_entries["winner"].combine_chunks()
            ),
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    canonical_ids = pa.nulls(len(probes), pa.int64())
    if len(probes) and len(shard):
        keys = _to_uint64_words(probes["digest"].combine_chunks())
        slots = PerfectHash(
            shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
        ).slots(keys)
        is_member = (_to_uint64_words(shard["digests"][0].values)[slots] == keys).all(
            axis=1
        )
        canonical_ids = pa.array(
            shard["winners"][0].values.to_numpy()[slots], mask=~is_member
        )
    return probes.select(["digest", "first_id"]).append_column("winner", canonical_ids)
