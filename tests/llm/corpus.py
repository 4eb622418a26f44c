"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "text_hash digest keep_id kept size signature component_id spans doc row length ids score language host shelf"
    " _salt label site rule vector a.b"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh sh ly".split(),
    "de": "sch ein ung keit ver ge be ich zu ü ö ß pf tz au".split(),
    "fr": "é ou eau aux que tre ment ier è ç oi ai elle pa vi".split(),
}


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a documents DataFrame with three partitions and the ``CLASHING_COLUMNS`` added."""
    return with_clashing_columns(make_df(spark, rows, schema).repartition(3))


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate ``num_words`` random pseudo-words from the syllables of ``language``."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in ``text``."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], [generate_text(rng, 1)], ["the"]]
        )
    return " ".join(words)
