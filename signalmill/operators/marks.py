"""Compute each org's event id watermark across its polls, without processing a whole org in one task.

Each poll is modelled as a *step* ``(needs_mark, first_id)``: it advances the watermark to ``first_id``
if that is higher, provided the watermark is at least ``needs_mark``. This precondition applies to a poll
with a failed page, which succeeds only if the watermark ends pagination before that page; otherwise it is null.

The precondition rules out a plain running maximum. However, steps never lower the watermark and are monotonic
in its starting value, so a block of steps can be compacted to one step per distinct ``needs_mark``.
Blocks are compacted in parallel, the compacted steps give each block its starting watermark, and then
the blocks are scanned in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from signalmill.scratch import materialize

POLLS_PER_BLOCK = 1024


def _advance_watermark(step: str, watermark: str) -> str:
    precondition = f"{step}.needs_mark IS NULL OR {step}.needs_mark <= {watermark}"
    return f"if({precondition}, greatest({watermark}, {step}.first_id), {watermark})"


def _fold_watermark_steps(steps: str, initial_watermark: str) -> str:
    return f"aggregate({steps}, {initial_watermark}, (reached, step) -> {_advance_watermark('step', 'reached')})"


def _running_watermarks(items: str, id_field: str, next_watermark: str) -> str:
    """Build SQL that emits each item's ``id_field`` and prior watermark, starting from the ``mark`` column."""
    watermarks = f"aggregate({items}, array(mark), (marks, item) -> array_append(marks, {next_watermark}))"
    return f"inline(arrays_zip({items}.{id_field}, slice({watermarks}, 1, array_size({items})))) AS ({id_field}, mark)"


def compute_prior_watermarks(
    steps: DataFrame, initial_watermarks: DataFrame, block_size: int = POLLS_PER_BLOCK
) -> DataFrame:
    """Compute ``mark_before`` for each ``(org, poll_id, needs_mark, first_id)`` from the org's initial ``mark``."""
    block_expr = f"monotonically_increasing_id() DIV {block_size} AS block"
    steps_with_block = steps.orderBy("org", "poll_id").selectExpr("*", block_expr)
    blocks = (
        materialize(steps_with_block)
        .groupBy("org", "block")
        .agg(
            expr(
                "sort_array(collect_list(struct(poll_id, needs_mark, first_id))) AS steps"
            )
        )
    )
    # Sort the strictest precondition first, so that no compacted step can enable a later one.
    compacted_steps = f"""transform(
        sort_array(array_distinct(steps.needs_mark), false),
        need -> named_struct('needs_mark', need, 'first_id', {_fold_watermark_steps("steps", "need")}))"""
    last_watermark = "element_at(marks, -1)"
    block_watermarks = (
        blocks.selectExpr(
            "org", f"struct(block, {compacted_steps} AS steps) AS shortened"
        )
        .groupBy("org")
        .agg(expr("sort_array(collect_list(shortened)) AS blocks"))
        .join(initial_watermarks, "org", "left")
        .selectExpr(
            "org",
            _running_watermarks(
                "blocks", "block", _fold_watermark_steps("item.steps", last_watermark)
            ),
        )
    )
    return (
        blocks.join(block_watermarks, ["org", "block"])
        .selectExpr(
            "org",
            _running_watermarks(
                "steps", "poll_id", _advance_watermark("item", last_watermark)
            ),
        )
        .withColumnRenamed("mark", "mark_before")
    )
