"""Category hierarchy construction and conversion rates by category and subtree."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.catalogue import with_item_category
from cartwise.operators.funnels import filter_valid_sessions, with_validity
from cartwise.operators.groups import (
    join_group_summary,
    broadcast_if_small,
    conversion_by,
    summarise,
)
from cartwise.operators.sessions import SESSION_TIMEOUT_SECONDS
from cartwise.operators.spans import (
    STAGE_COUNTS,
    build_activity_spans,
    aggregate_spans,
    merge_spans,
    explode_session_slots,
)
from cartwise.sources.scratch import checkpoint
from cartwise.sources.sizing import (
    repartition_for_tasks,
    shuffles_over,
    estimate_task_count,
)

MAX_LEVEL = 10


def build_category_hierarchy(
    edges: DataFrame, max_level: int = MAX_LEVEL, root_marker: int | None = 0
) -> DataFrame:
    """Resolve each category's root, level and ``lineage`` (the path from itself to the root).

    A category is a root if its parent is null or ``root_marker``. Categories that do not reach a root
    within ``max_level`` steps are dropped: orphans, cycles, overly deep nodes and their descendants.

    Each self-join resolves one ancestor level. The joins form a single plan with a shared lookup
    side, which avoids running a job per level.
    """
    parent = F.nullif(F.col("parentid"), F.lit(root_marker).cast("bigint"))
    parent_lookup = edges.select(
        F.col("categoryid").alias("step"), parent.alias("beyond")
    )
    paths = edges.select(
        "categoryid",
        "parentid",
        F.array("categoryid").alias("lineage"),
        parent.alias("next"),
    )
    for _ in range(max_level):
        # Categories that have reached a root join on their own id to avoid skew on a null join key.
        paths = paths.join(
            parent_lookup, F.expr("coalesce(next, categoryid) = step")
        ).selectExpr(
            "categoryid",
            "parentid",
            "if(next IS NULL, lineage, concat(lineage, array(next))) AS lineage",
            "if(next IS NULL, NULL, beyond) AS next",
        )
    return paths.filter("next IS NULL").selectExpr(
        "categoryid",
        "parentid",
        "element_at(lineage, -1) AS root_category_id",
        "size(lineage) - 1 AS category_level",
        "lineage",
    )


def category_table(edges: DataFrame) -> DataFrame:
    """Build the clean category table: :func:`build_category_hierarchy` without ``lineage``."""
    return build_category_hierarchy(edges).drop("lineage")


def tree_shape(tree: DataFrame) -> DataFrame:
    """Return one row with the hierarchy's category count, root count and maximum depth."""
    return summarise(
        tree,
        total_categories="count(*)",
        root_categories="count_if(category_level = 0)",
        max_depth="max(category_level)",
    )


def category_level_stats(tree: DataFrame, edges: DataFrame) -> DataFrame:
    """Count categories per level, with hierarchy-wide statistics and the number of unresolved categories."""
    global_window = Window.partitionBy()
    level_counts = summarise(
        tree, ["category_level"], categories="count(*)"
    ).withColumns(
        {
            "total_categories": F.sum("categories").over(global_window),
            "root_categories": F.min_by("categories", "category_level").over(
                global_window
            ),
            "max_depth": F.max("category_level").over(global_window),
        }
    )
    stats = join_group_summary(level_counts, summarise(edges, listed="count(*)"))
    return stats.withColumn("unplaced", F.expr("listed - total_categories")).drop(
        "listed"
    )


class CategoryActivity(NamedTuple):
    """Valid sessions and their category interactions.

    ``touches`` holds event counts per funnel stage, in one or more rows per session and category.
    """

    sessions: DataFrame
    touches: DataFrame


def build_category_activity(
    events: DataFrame, properties: DataFrame, gap_s: int = SESSION_TIMEOUT_SECONDS
) -> CategoryActivity:
    """Join valid sessions to their items' categories as of event time.

    Events are aggregated into per-category spans once, and the spans are reused to build the sessions.
    """
    projected = events.select(
        "visitorid", "event_datetime", "event_type", "itemid", "event_ts_ms"
    )
    tasks = estimate_task_count(events)
    keys = ["visitorid", "slot"]
    with shuffles_over(events.sparkSession, tasks):
        categorised = with_item_category(projected, properties)
        spans = checkpoint(
            build_activity_spans(categorised, gap_s, also_by=["categoryid"])
        )
    slot_spans = repartition_for_tasks(
        aggregate_spans(repartition_for_tasks(spans, tasks, *keys), keys),
        tasks,
        "visitorid",
    )
    sessions = filter_valid_sessions(with_validity(merge_spans(slot_spans, gap_s)))
    slots = sessions.select(
        "visitorid", "session_start", "has_transaction", explode_session_slots(gap_s)
    )
    category_spans = spans.dropna(subset=["categoryid"]).select(
        *keys, "categoryid", *STAGE_COUNTS
    )
    touches = repartition_for_tasks(category_spans, tasks, *keys).join(
        repartition_for_tasks(slots, tasks, *keys), keys
    )
    return CategoryActivity(sessions, touches.drop("slot"))


def category_conversion(touches: DataFrame, tree: DataFrame) -> DataFrame:
    """Compute the session conversion rate per category, adding the root category where known."""
    rates = conversion_by(
        touches.drop(*STAGE_COUNTS).distinct(), ["categoryid"], "has_transaction"
    )
    return rates.join(tree, "categoryid", "left").select(
        "categoryid", "root_category_id", "sessions", "conversions", "conv_rate"
    )


def subtree_conversion(touches: DataFrame, tree: DataFrame) -> DataFrame:
    """Roll up conversion over each category in ``tree`` and its descendants, counting a session once.

    Rows are repartitioned by session before the lineage is exploded, so deduplicating the exploded
    rows needs no shuffle.
    """
    ancestor_sessions = (
        touches.join(
            broadcast_if_small(tree.select("categoryid", "lineage")), "categoryid"
        )
        .repartition("visitorid", "session_start")
        .selectExpr(
            "visitorid",
            "session_start",
            "has_transaction",
            "explode(lineage) AS categoryid",
        )
        .distinct()
    )
    rates = conversion_by(ancestor_sessions, ["categoryid"], "has_transaction")
    categories = tree.select("categoryid", "category_level")
    return categories.join(rates, "categoryid", "left").fillna(
        0, ["sessions", "conversions"]
    )
