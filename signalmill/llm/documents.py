"""Helpers for extracting text from a document table and filtering the table by id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)


def sanitise_text(text: Column) -> Column:
    """Coerce text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``text_hash`` for non-null ids. The hash distinguishes rows sharing an id."""
    return (
        docs.filter("doc_id IS NOT NULL")
        .select(
            col("doc_id").cast("long").alias("doc_id"),
            sanitise_text(col("text")).alias("text"),
        )
        .withColumn("text_hash", xxhash64("text"))
    )


def select_documents(docs: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc_id`` in ``keep_ids``.

    Duplicate ids resolve to the row with the greatest text. Ties are broken by the other columns serialised as JSON.
    """
    rows = docs.select("doc_id", struct("*").alias("doc")).join(
        keep_ids.select("doc_id"), "doc_id", "left_semi"
    )
    tiebreaker = to_json(col("doc").dropFields("text"))
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("doc.text"), tiebreaker.desc())
    )
    return rows.withColumn("place", rank).filter("place = 1").select("doc.*")
