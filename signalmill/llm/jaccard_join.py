"""An exact partition-based Jaccard self-join on word shingles (Deng et al., PVLDB 2015).

Within each set-size band, shingles are hash-partitioned into segments. Matching sets differ in at most ``H``
shingles, so a set finds every match with ``H + 1`` probe steps across its segments. A segment's first step
tests for equality, and its second tests for a difference of at most one shingle. The join runs as follows.

1. Collapse identical sets into equivalence classes, each represented by its smallest document id.
2. Prune sets with more than ``H`` unshared segments, since probing those segments finds no candidates.
3. When clustering, first compare each remaining set with the most frequent pivot of its posting lists. This
   connects a large cluster of near-duplicates with one comparison per member.
4. For sets that still share enough shingles with other components, index each segment's subset and its
   one-deletion neighbours. Each set probes the shortest posting lists, which avoids boilerplate.
5. Verify all unconnected candidate pairs against their words, so no match between components is missed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    dense_rank,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from signalmill.llm import shingles
from signalmill.llm.documents import select_documents, prepare_texts
from signalmill.llm.shingles import BANDS, SKETCH_WORDS, SimilarityConfig
from signalmill.operators.components import connected_components
from signalmill.operators.skew import look_up
from signalmill.scratch import spool

_BAND = f"CAST(signature & {BANDS - 1} AS int)"
_LIST = ["signature", "is_whole"]

# Number of segments per band used to choose pivots (leaders). A poor choice affects runtime but never recall.
_SEGMENTS_FOR_LEADERS = 48
# Longer posting lists are split into buckets (``shelf``) of about this size, each searched by a separate task.
_ENTRIES_PER_SHELF = 10_000
_ROUNDING_ERROR = 1e-6


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and ``component_id``, its connected component's smallest id.

    The similarity threshold is inclusive. Texts without words match nothing, not even each other.
    For duplicate ids, the row with the most shingles represents the document.
    """
    members = _equivalence_classes(docs, similarity)
    sets = _candidate_classes(docs, members, similarity)
    components = connected_components(
        _links_to_edges(_verified(_likely_pairs(sets, similarity), sets, similarity))
    )
    cross_edges = spool(
        _links_to_edges(_cross_component_links(components, sets, similarity))
    )
    if not cross_edges.isEmpty():
        components = connected_components(components.unionByName(cross_edges))
    return look_up(
        members,
        components.withColumnRenamed("node", "class_id"),
        "class_id",
        "doc_id",
        "left",
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(parent, class_id) AS component_id"
    )


def jaccard_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from ``doc_id`` to equivalence ``class_id``, and all matching pairs of classes.

    Each pair has ``class_id``, a greater ``partner_class_id`` and ``similarity``. The number of pairs is
    quadratic in cluster size, so prefer :func:`near_duplicate_groups` unless you need the pairs themselves.
    """
    members = _equivalence_classes(docs, similarity)
    no_components = members.selectExpr("doc_id AS node", "doc_id AS parent").filter(
        lit(False)
    )
    links = _cross_component_links(
        no_components, _candidate_classes(docs, members, similarity), similarity
    ).selectExpr(
        "least(doc_id, partner_id) AS class_id",
        "greatest(doc_id, partner_id) AS partner_class_id",
        "common / total AS similarity",
    )
    return members.select("doc_id", "class_id"), links


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per near-duplicate group, keeping the smallest id and preserving all columns."""
    return select_documents(
        docs, near_duplicate_groups(docs, similarity).filter("doc_id = component_id")
    )


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "greatest(doc_id, partner_id) AS node", "least(doc_id, partner_id) AS parent"
    )


def _equivalence_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``size`` and ``class_id``: the smallest id with the same set, or its own id if empty."""
    sets = spool(
        prepare_texts(docs)
        .mapInArrow(partial(shingles.summarise, similarity), shingles.SUMMARIES_SCHEMA)
        .groupBy("doc_id")
        .agg(
            F.max(struct("size", "set_digest", "text_hash", "sketch")).alias("chosen"),
            count("*").alias("row_count"),
        )
        .select("doc_id", "chosen.*", "row_count")
    )
    classes = sets.groupBy("set_digest").agg(F.min("doc_id").alias("first_id"))
    return spool(
        look_up(sets, classes, "set_digest", spread_by="doc_id").selectExpr(
            "doc_id",
            "text_hash",
            "size",
            "sketch",
            "row_count",
            "if(size = 0, doc_id, first_id) AS class_id",
        )
    )


def _candidate_classes(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``size`` and ``sketch`` for classes not pruned by their unshared segment count."""
    unshared_counts = (
        prepare_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(
            partial(shingles.sign_segments, similarity, None),
            shingles.SIGNATURES_SCHEMA,
        )
        .groupBy("signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id", expr(_BAND).alias("band"))
        .agg(count("*").alias("unshared"))
    )
    band_max = "shiftleft(1L, band)"
    bands = f"filter(sequence(0, {BANDS - 1}), band -> 2 * size > {band_max} AND 100 * {band_max} >= {similarity.percent} * size)"
    max_partner_size = (
        f"if(size > {band_max}, {band_max}, size * 100 DIV {similarity.percent})"
    )
    candidates = spool(
        members.filter("doc_id = class_id")
        .selectExpr("*", f"explode({bands}) AS band")
        .join(unshared_counts, ["doc_id", "band"], "left")
        # Rows with duplicate ids have their counts combined, so they cannot be pruned safely.
        .filter(
            f"row_count > 1 OR coalesce(unshared, 0) <= {similarity.differences_sql('size', max_partner_size)}"
        )
        .select("doc_id", "text_hash", "size", "sketch")
        .distinct()
    )
    return spool(
        prepare_texts(docs)
        .join(candidates, ["doc_id", "text_hash"])
        .dropDuplicates(["doc_id", "text_hash"])
    )


def _likely_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set with its most frequent pivot, the posting list member with the greatest total list length."""
    sign_segments = partial(shingles.sign_segments, similarity, _SEGMENTS_FOR_LEADERS)
    entries = sets.select("doc_id", "text").mapInArrow(
        sign_segments, shingles.SIGNATURES_SCHEMA
    )
    centrality = F.sum("holders").over(Window.partitionBy("doc_id"))
    shared = spool(
        _filter_by_posting_stats(
            entries, ["count(*) AS holders"], "holders > 1"
        ).withColumn("centrality", centrality)
    )
    return (
        _filter_by_posting_stats(
            shared, ["max(struct(centrality, doc_id)).doc_id AS partner_id"], "true"
        )
        .groupBy("doc_id", "partner_id")
        .count()
        .groupBy("doc_id")
        .agg(expr("max(struct(count, partner_id)).partner_id AS partner_id"))
        .filter("doc_id != partner_id")
    )


def _cross_component_links(
    components: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all matching pairs of sets that are not already connected in ``components``."""
    labelled_sets = sets.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).selectExpr(
        "doc_id", "text", "size", "sketch", "coalesce(parent, doc_id) AS component"
    )
    sets = _filter_by_shared_shingles(labelled_sets, similarity)
    entries = sets.select("doc_id", "text").mapInArrow(
        partial(shingles.index_entries, similarity), shingles.ENTRIES_SCHEMA
    )
    count_exprs = [
        "count_if(is_whole) AS wholes",
        "count_if(NOT is_whole) AS deletions",
    ]
    postings = spool(
        _filter_by_posting_stats(
            entries, count_exprs, "wholes > 0 AND wholes + deletions > 1"
        )
    )
    probes = spool(_cheapest_probes(postings, similarity))
    return _verified(
        _candidate_pairs(probes, postings, sets, similarity), sets, similarity
    )


def _filter_by_shared_shingles(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep sets that share enough shingles with other components (``contested``) to reach the threshold.

    A match requires an overlap of at least a fixed fraction of the two sets' combined size. Each shingle's
    contribution is upper-bounded by assuming that the partner is the smallest set containing it.
    """
    list_shingles = partial(shingles.list_shingles, similarity)
    entries = sets.select("doc_id", "component", "size", "text").mapInArrow(
        list_shingles, shingles.SHINGLES_SCHEMA
    )
    agg_exprs = [
        "min(component) != max(component) AS is_contested",
        "min(size) AS smallest",
    ]
    overlap_bound = (
        f"sum(1 / (size + greatest(smallest, size * {similarity.percent} / 100)))"
    )
    counts = (
        _filter_by_posting_stats(entries, agg_exprs, "is_contested")
        .groupBy("doc_id")
        .agg(count("*").alias("contested"), expr(overlap_bound).alias("part"))
        .filter(
            col("part") + _ROUNDING_ERROR
            >= similarity.percent / (100 + similarity.percent)
        )
    )
    return spool(sets.join(counts.drop("part"), "doc_id"))


def _filter_by_posting_stats(
    entries: DataFrame, agg_exprs: list[str], condition: str
) -> DataFrame:
    """Add per-signature ``agg_exprs`` to the entries, keeping only signatures that satisfy ``condition``.

    Each posting list is salted 64 ways. A bitmask tracks the salts in use, so aggregates are replicated only to those.
    """
    salted = entries.withColumn("salt", pmod(xxhash64("doc_id"), lit(64)).cast("int"))
    posting_stats = (
        salted.groupBy("signature")
        .agg(expr("bit_or(shiftleft(1L, salt)) AS salts"), *map(expr, agg_exprs))
        .filter(condition)
        .selectExpr("*", "explode(sequence(0, 63)) AS salt")
        .filter("bit_get(salts, salt) = 1")
    )
    # Force a sort-merge join: the planner badly underestimates both sides from their source texts and may broadcast one.
    return salted.join(posting_stats.hint("merge"), ["signature", "salt"]).drop(
        "salt", "salts"
    )


def _cheapest_probes(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select the posting lists each set must probe, skipping as many of its most expensive steps as is safe.

    Step 1 of a segment probes for an identical subset. Step 2 matches the full subset against other sets'
    one-deletion neighbours and vice versa; its cost is never treated as lower than that of step 1.
    """
    lookups = postings.selectExpr(
        "doc_id",
        "size",
        "segment",
        "signature",
        f"{_BAND} AS band",
        "stack(2, 1, true, if(is_whole, wholes - 1, NULL), 2, NOT is_whole, if(is_whole, deletions, wholes))"
        " AS (step, is_whole, cost)",
    ).filter("step = 2 OR cost > 0")
    segment_window = Window.partitionBy("doc_id", "band", "segment")
    band_window = Window.partitionBy("doc_id", "band")
    step1_cost, step2_cost = (
        F.sum(expr(f"if(step = {step}, cost, 0)")).over(segment_window)
        for step in (1, 2)
    )
    cost_desc_window = band_window.orderBy(desc("step_cost"), desc("step"), "segment")
    total_steps = (
        2
        * lit([similarity.segments(band) for band in range(BANDS)]).cast("array<long>")[
            col("band")
        ]
    )
    required_steps = (
        expr(similarity.differences_sql("size", "least(size, shiftleft(1L, band))")) + 1
    )
    return (
        lookups.repartition("doc_id", "band")
        .withColumn(
            "step_cost",
            when(col("step") == 1, step1_cost).otherwise(
                greatest(step1_cost, step2_cost)
            ),
        )
        .withColumn("dearness", dense_rank().over(cost_desc_window))
        .filter((col("dearness") > total_steps - required_steps) & (col("cost") > 0))
        .select("doc_id", "size", *_LIST)
    )


def _candidate_pairs(
    probes: DataFrame,
    postings: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return cross-component pairs that share a posting list and pass the cheap overlap and sketch filters.

    The larger set probes for the smaller. Members of a posting list's largest component are joined only with
    the list's other entries, never with each other.
    """

    def meets_threshold(overlap: str, size_sum: str) -> Column:
        return expr(
            f"{100 + similarity.percent} * {overlap} >= {similarity.percent} * ({size_sum})"
        )

    in_own_band = postings.filter(f"size <= shiftleft(1L, {_BAND})")
    join_sides = [
        df.selectExpr(*_LIST, "doc_id", f"{is_probe} AS asks")
        for df, is_probe in ((probes, True), (in_own_band, False))
    ]
    entries = join_sides[0].union(join_sides[1]).join(sets.drop("text"), "doc_id")
    stats = (
        entries.groupBy(*_LIST, "component")
        .agg(
            count("*").alias("visits"),
            F.min("size").alias("smallest"),
            bool_or("asks").alias("is_probed"),
        )
        .groupBy(_LIST)
        .agg(
            expr("max(struct(visits, component)).component AS main_component"),
            expr(f"ceil(sum(visits) / {_ENTRIES_PER_SHELF}) AS shelves"),
            F.min("smallest").alias("smallest"),
            expr("bool_or(is_probed) AND count(*) > 1 AS is_needed"),
        )
        .filter("is_needed")
    )
    entries = spool(
        look_up(entries, stats, _LIST, spread_by="doc_id").filter(
            meets_threshold("contested", "size + smallest")
        )
    )

    is_probe = col("asks")
    is_main = col("component") == col("main_component")
    bucketed = entries.withColumn("shelf", pmod(xxhash64("doc_id"), "shelves"))
    replicated = entries.filter(~is_main).withColumn(
        "shelf", expr("explode(sequence(0L, shelves - 1))")
    )
    hamming_distance = " + ".join(
        f"bit_count(own.sketch[{i}] ^ other.sketch[{i}])" for i in range(SKETCH_WORDS)
    )

    def join_pairs(probe_side: DataFrame, index_side: DataFrame) -> DataFrame:
        return (
            probe_side.alias("own")
            .join(index_side.alias("other"), [*_LIST, "shelf"])
            .filter(
                "own.component != other.component AND (other.size, other.doc_id) < (own.size, own.doc_id)"
            )
            .filter(
                meets_threshold(
                    "least(own.contested, other.contested)", "own.size + other.size"
                )
            )
            .filter(
                f"{hamming_distance} <= {similarity.differences_sql('own.size', 'other.size')}"
            )
            .selectExpr("own.doc_id", "other.doc_id AS partner_id")
        )

    non_main_pairs = join_pairs(replicated.filter(is_probe), bucketed.filter(~is_probe))
    return non_main_pairs.union(
        join_pairs(bucketed.filter(is_probe & is_main), replicated.filter(~is_probe))
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs whose exact Jaccard similarity meets the threshold, with their intersection and union sizes."""
    texts = sets.select("doc_id", "text")
    with_text = look_up(spool(pairs), texts, "doc_id", spread_by="partner_id")
    text_pairs = look_up(
        with_text,
        texts.toDF("partner_id", "partner_text"),
        "partner_id",
        spread_by="doc_id",
    )
    overlaps = text_pairs.mapInArrow(
        partial(shingles.measure_overlaps, similarity), shingles.OVERLAPS_SCHEMA
    )
    return overlaps.filter(f"100 * common >= {similarity.percent} * total")
