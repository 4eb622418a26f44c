"""Pack tokenised documents into fixed-length training sequences with little padding and no unnecessary splits.

Only the histogram of piece lengths is collected to the driver. The resulting plan has one slot per piece. The
n-th piece of a given length is assigned the n-th slot of that length, so tasks can assign slots independently.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from signalmill.llm.documents import prepare_texts
from signalmill.llm.packing_plan import PackingPlan, plan_sequences
from signalmill.llm.token_ids import TextEncoder
from signalmill.llm.words import split_text_batches
from signalmill.scratch import spool

CAPACITY = 2048

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split rows over ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, the zero-based ``piece`` index, ``start`` within the document, ``length`` and ``ids``
    (little-endian unsigned integers of ``id_bytes`` bytes). Null or empty text yields one piece with only ``end_id``.
    Rows are not deduplicated. The tokenizer file is read on the driver, so executors do not need a copy.
    """
    split_fn = partial(
        _tokenise_and_split,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        capacity,
        end_id,
        np.dtype(f"<u{id_bytes}"),
    )
    return (
        prepare_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(
            split_fn, "doc_id long, piece int, start long, length long, ids binary"
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add or replace each piece's zero-based ``sequence_id`` and in-sequence ``offset``. Sequences have no gaps.

    Every ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned slots in an order
    determined by ``doc_id`` and ``piece``. All other columns are preserved.
    """
    spark = pieces.sparkSession
    # Rank pieces within salted shards to mitigate skew: a single length may account for most of the corpus.
    salt = pmod(
        xxhash64("doc_id", "piece"),
        lit(int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    salted_df = spool(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), "length", salt.alias("shelf")
        )
    )
    counts_df = spool(
        salted_df.groupBy("length", "shelf").agg(F.count("*").alias("pieces"))
    )

    histogram = np.zeros(capacity + 1, np.int64)
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for length, count in counts_df.groupBy(length_bin).agg(F.sum("pieces")).collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    runs_broadcast = spark.sparkContext.broadcast(
        _slot_runs(plan_sequences(histogram), capacity)
    )
    slot_offsets = np.cumsum(histogram) - histogram

    @arrow_udf("long")
    def get_token_offset(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        first_slots, token_offsets = runs_broadcast.value
        slot = slot_offsets[lengths.to_numpy()] + ranks.to_numpy()
        run = np.searchsorted(first_slots, slot, "right") - 1
        return pa.array(token_offsets[run] + (slot - first_slots[run]) * capacity)

    shard_offset = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("shelf")
    ) - col("pieces")
    rank_in_shard = (
        row_number().over(
            Window.partitionBy("length", "shelf").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    return (
        salted_df.join(
            counts_df.select("length", "shelf", shard_offset.alias("earlier")),
            ["length", "shelf"],
        )
        .withColumn("rank", col("earlier") + rank_in_shard)
        .withColumn("position", get_token_offset("length", "rank"))
        .selectExpr(
            "row.*",
            f"position DIV {capacity} AS sequence_id",
            f"position % {capacity} AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: unpadded ``ids``, plus per-piece document ids and lengths for attention masking."""
    sorted_parts_df = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts")
    )
    return sorted_parts_df.selectExpr(
        "sequence_id",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def _tokenise_and_split(
    definition: str,
    capacity: int,
    end_id: int,
    id_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_text_batches(batches):
        encoder = encoder or TextEncoder(definition)
        encoded = encoder.ids(batch["text"])
        end_offsets = encoded.offsets.to_numpy()[1:]
        ids = np.insert(encoded.values.to_numpy(), end_offsets, end_id)
        if ids.max() > np.iinfo(id_type).max:
            raise ValueError(f"id {ids.max()} does not fit in {id_type.itemsize} bytes")
        documents = np.split(
            ids.astype(id_type), end_offsets[:-1] + np.arange(1, len(end_offsets))
        )
        pieces = [
            (doc_id, start // capacity, start, len(piece), piece.tobytes())
            for doc_id, document in zip(
                batch["doc_id"].to_pylist(), documents, strict=True
            )
            for start in range(0, len(document), capacity)
            for piece in [document[start : start + capacity]]
        ]
        yield pa.record_batch(
            list(map(list, zip(*pieces, strict=True))), schema=_PIECES_SCHEMA
        )


def _slot_runs(plan: PackingPlan, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Index slots by ascending length. A run is one pattern position across that pattern's consecutive sequences.

    Returns each run's first slot index and that slot's token offset in the concatenation of all sequences.
    """
    num_runs = sum(map(len, plan))
    first_sequence_ids = accumulate(plan.values(), initial=0)
    runs = np.fromiter(
        (
            (length, repeats, first_sequence_id * capacity + offset)
            for (pattern, repeats), first_sequence_id in zip(
                plan.items(), first_sequence_ids, strict=False
            )
            for length, offset in zip(
                pattern, accumulate(pattern, initial=0), strict=False
            )
        ),
        np.dtype((np.int64, 3)),
        num_runs,
    )
    _, repeats, token_offsets = runs[np.argsort(runs[:, 0], kind="stable")].T
    return np.cumsum(repeats) - repeats, token_offsets.copy()
