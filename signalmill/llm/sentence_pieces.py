"""SentencePiece encoding and decoding, with very long documents distributed across tasks by a max-plus scan.

A long text is split at fixed offsets, even in the middle of a word. The state at a chunk boundary is the piece
that covers it and that piece's overhang: the number of characters it extends into the next chunk.

1. Each chunk yields a transfer matrix: the best path weight from each entry state to each exit state.
2. A document's matrices are multiplied in a tree reduction, which selects the state at every boundary.
3. Each chunk then independently finds the best path between its entry and exit states.

A short text is a single chunk and needs only the last step. The ids do not depend on the chunk boundaries.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    count,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    split,
    transform,
    unhex,
)
from sentencepiece import SentencePieceProcessor

from signalmill.llm.documents import prepare_texts
from signalmill.llm.piece_lattice import (
    NO_PIECE,
    SPACE_MARK,
    WORD_END,
    Lattice,
    Vocabulary,
)
from signalmill.llm.words import WordCache, Words, split_text_batches
from signalmill.scratch import spool

CHUNK_CHARACTERS = 16_384

_CHUNK_KEY = ["row_key", "chunk_no"]
_CHUNKS_SCHEMA = (
    "doc_id long, text_hash long, row_key long, chunk_no long, before string, text string, outer_words string,"
    " after string"
)
_MATRICES_SCHEMA = "row_key long, chunk_no long, matrix array<struct<entry: long, exit: long, weight: double>>"
_MATRIX_TYPE = pa.list_(
    pa.struct({"entry": pa.int64(), "exit": pa.int64(), "weight": pa.float64()})
)
# A chunk without spaces is processed once per entry state, so cap the characters across all states to bound memory.
_MAX_BATCH_CHARACTERS = 2_000_000
_OVERHANGS = 1024

Batches = Iterable[pa.RecordBatch]
# Maps (entry state, exit state) to the best path's weight and its states at every boundary after the first.
Matrix = dict[tuple[int, int], tuple[float, tuple[int, ...]]]


def encode(
    docs: DataFrame, model_file: str, chunk_characters: int = CHUNK_CHARACTERS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, piece ``ids`` and the number of ``chunks`` for every row, including duplicates.

    A null or empty text has no ids. Ties go to the leftmost merge, or to the unigram path with the longer
    last piece. The model is loaded on the driver, so executors do not need a copy of the file.
    """
    model = SentencePieceProcessor(model_file=model_file)
    return encode_with_vocabulary(docs, Vocabulary.of(model), model, chunk_characters)


def encode_with_vocabulary(
    docs: DataFrame,
    vocabulary: Vocabulary,
    normaliser: SentencePieceProcessor,
    chunk_characters: int,
) -> DataFrame:
    """Encode documents like :func:`encode`, using a vocabulary that need not come from a model file."""
    texts = prepare_texts(docs)
    is_long = length("text") > chunk_characters
    encoded_short = texts.filter(~is_long).mapInArrow(
        lambda batches: _viterbi_encode(vocabulary, _normalise(normaliser, batches)),
        "doc_id long, text_hash long, ids array<int>",
    )

    # Row keys are non-deterministic across task retries, so materialise them before anything depends on them.
    chunks = spool(
        texts.filter(is_long)
        .withColumn("row_key", monotonically_increasing_id())
        .mapInArrow(
            lambda batches: _split_into_chunks(
                chunk_characters, vocabulary.longest, _normalise(normaliser, batches)
            ),
            _CHUNKS_SCHEMA,
        )
    )
    overhangs = (
        chunks.selectExpr(*_CHUNK_KEY, "before", "outer_words AS text", "after")
        .repartition(*_CHUNK_KEY)
        .mapInArrow(partial(_transfer_matrices, vocabulary), _MATRICES_SCHEMA)
        .groupBy("row_key")
        .agg(
            expr(
                "array_sort(collect_list(struct(chunk_no, matrix))).matrix AS matrices"
            )
        )
        .mapInArrow(_choose_overhangs, "row_key long, overhangs array<int>")
        .selectExpr(
            "row_key",
            "inline(transform(overhangs, (taken, i) -> struct(bigint(i), coalesce(get(overhangs, i - 1), 0), taken)))"
            " AS (chunk_no, given, taken)",
        )
    )
    encoded_long = (
        chunks.repartition(*_CHUNK_KEY)
        .join(overhangs, _CHUNK_KEY)
        .selectExpr(
            "doc_id",
            "text_hash",
            *_CHUNK_KEY,
            "substr(concat(text, left(after, taken)), given + 1) AS text",
        )
        .mapInArrow(
            partial(_viterbi_encode, vocabulary),
            "doc_id long, text_hash long, row_key long, chunk_no long, ids array<int>",
        )
        .groupBy("doc_id", "text_hash", "row_key")
        .agg(
            expr("flatten(sort_array(collect_list(struct(chunk_no, ids))).ids) AS ids"),
            count("*").alias("chunks"),
        )
    )
    return encoded_short.withColumn("chunks", lit(1)).unionByName(
        encoded_long.drop("row_key")
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, adding or replacing that column. Null ``ids`` give a null text.

    Control pieces decode to an empty string, null or out-of-vocabulary ids to the unknown piece, and invalid
    UTF-8 bytes to U+FFFD. As in any SentencePiece model, the space marker U+2581 decodes to a space.
    """
    model = SentencePieceProcessor(model_file=model_file)
    unknown_hex = model.decode([model.unk_id()]).encode().hex()

    def piece_to_hex(piece_id: int) -> str:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return piece.removeprefix("<0x").removesuffix(">")
        if model.is_unknown(piece_id):
            return unknown_hex
        return (
            ""
            if model.is_control(piece_id)
            else piece.replace(SPACE_MARK, " ").encode().hex()
        )

    hex_lookup = split(lit(",".join(map(piece_to_hex, range(len(model))))), ",")
    text_bytes = unhex(
        array_join(
            transform("ids", lambda piece_id: get(hex_lookup, piece_id)),
            "",
            unknown_hex,
        )
    )
    text = make_valid_utf8(text_bytes.cast("string"))
    adds_prefix_space = model.normalize("a").startswith(SPACE_MARK)
    return encoded.withColumn(
        "text", regexp_replace(text, r"\A ", "") if adds_prefix_space else text
    )


def _normalise(model: SentencePieceProcessor, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        texts = [
            model.normalize(text).replace(SPACE_MARK, " ")
            for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns(["text"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _viterbi_encode(vocabulary: Vocabulary, batches: Batches) -> Batches:
    """Replace ``text`` with its best path's ``ids``. Paths meet at word boundaries, so results are cached per word."""
    cache = None
    for batch in split_text_batches(batches):
        cache = cache or WordCache(Lattice(vocabulary).encode)
        yield batch.drop_columns(["text"]).append_column(
            "ids", cache.ids(Words.with_leading_spaces(batch["text"]))
        )


def _split_into_chunks(chunk_size: int, context_size: int, batches: Batches) -> Batches:
    """Split each text into chunks, with their boundary words and enough context on each side to fit one piece."""
    for batch in batches:
        for row in batch.to_pylist():
            text = row.pop("text")
            starts = range(0, max(len(text), 1), chunk_size)
            chunks = [text[start : start + chunk_size] for start in starts]
            yield pa.record_batch(
                {
                    **{name: [value] * len(starts) for name, value in row.items()},
                    "chunk_no": np.arange(len(starts)),
                    "before": [
                        text[max(start - context_size, 0) : start] for start in starts
                    ],
                    "text": chunks,
                    "outer_words": list(map(_boundary_words, chunks)),
                    "after": [
                        text[start + chunk_size : start + chunk_size + context_size]
                        for start in starts
                    ],
                }
            )


def _transfer_matrices(vocabulary: Vocabulary, batches: Batches) -> Batches:
    lattice = None
    for batch in split_text_batches(batches):
        lattice = lattice or Lattice(vocabulary)
        matrices = [[] for _ in range(len(batch))]
        for rows in _matrix_rows(vocabulary, batch.to_pylist()):
            chunk_indices, pieces, overhangs, texts, limits = zip(*rows, strict=True)
            paths = lattice.forward(texts, pieces, limits)
            for row, (origin, end) in enumerate(
                zip(paths.origins, paths.ends, strict=True)
            ):
                entry_state, boundary = (
                    _encode_state(pieces[row], overhangs[row]),
                    origin + limits[row],
                )
                reachable = [
                    pos
                    for pos in range(max(origin, boundary), end + 1)
                    if paths.weight[pos] > -np.inf
                ]
                matrices[chunk_indices[row]] += [
                    (
                        entry_state,
                        _encode_state(paths.last[pos], pos - boundary),
                        paths.weight[pos],
                    )
                    for pos in reachable
                ]
        yield batch.select(_CHUNK_KEY).append_column(
            "matrix", pa.array(matrices, _MATRIX_TYPE)
        )


def _matrix_rows(vocabulary: Vocabulary, chunks: list[dict]) -> Iterator[list[tuple]]:
    """Yield size-bounded batches of (chunk index, entry piece, overhang, remaining text, chunk end offset)."""
    rows, num_chars = [], 0
    for chunk_index, chunk in enumerate(chunks):
        text = chunk["text"]
        extended_text = text + chunk["after"]
        for piece, overhang in _boundary_pieces(
            vocabulary, chunk["before"], extended_text
        ):
            if num_chars > _MAX_BATCH_CHARACTERS:
                yield rows
                rows, num_chars = [], 0
            rows.append(
                (
                    chunk_index,
                    piece,
                    overhang,
                    extended_text[overhang:],
                    len(text) - overhang,
                )
            )
            num_chars += len(extended_text)
    yield rows


def _boundary_words(text: str) -> str:
    """Drop a chunk's interior words. They add the same weight to every matrix cell, so the best path is unchanged."""
    word_end = WORD_END.search(text)
    return (
        text
        if word_end is None
        else text[: word_end.end()] + text[len(text[: text.rindex(" ")].rstrip(" ")) :]
    )


def _boundary_pieces(
    vocabulary: Vocabulary, before: str, after: str
) -> list[tuple[int, int]]:
    """Return (piece id, overhang) for every piece that could cover the last character before a chunk boundary."""
    if not before:
        return [(NO_PIECE, 0)]
    candidates = [] if before[-1] in vocabulary.ids else [(vocabulary.unknown_id, 0)]
    for start in range(len(before)):
        for overhang in range(min(len(after), vocabulary.longest) + 1):
            if (piece := before[start:] + after[:overhang]) in vocabulary.ids:
                candidates.append((vocabulary.ids[piece], overhang))
    return candidates


def _encode_state(piece: int, overhang: int) -> int:
    return int(piece * _OVERHANGS + overhang)


def _max_plus_product(left: Matrix, right: Matrix) -> Matrix:
    """Compute the max-plus matrix product, tracking the states along each best path."""
    product = {}
    for (left_entry, left_exit), (left_weight, left_states) in left.items():
        for (right_entry, right_exit), (right_weight, right_states) in right.items():
            if (
                left_exit == right_entry
                and left_weight + right_weight
                > product.get((left_entry, right_exit), (-np.inf,))[0]
            ):
                product[left_entry, right_exit] = (
                    left_weight + right_weight,
                    left_states + right_states,
                )
    return product


def _scan(matrices: list[Matrix]) -> Matrix:
    mid = len(matrices) // 2
    return (
        _max_plus_product(_scan(matrices[:mid]), _scan(matrices[mid:]))
        if mid
        else matrices[0]
    )


def _choose_overhangs(batches: Batches) -> Batches:
    """Compute how far each chunk's last piece extends into the next chunk on its document's best path."""
    for batch in batches:
        overhangs = []
        for doc_matrices in batch["matrices"]:
            matrices = [
                {
                    (cell["entry"], cell["exit"]): (cell["weight"], (cell["exit"],))
                    for cell in cells
                }
                for cells in doc_matrices.as_py()
            ]
            _, states = max(_scan(matrices).values())
            overhangs.append([state % _OVERHANGS for state in states])
        yield batch.select(["row_key"]).append_column(
            "overhangs", pa.array(overhangs, pa.list_(pa.int32()))
        )
