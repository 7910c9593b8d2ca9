"""Per-session view, cart and purchase funnels, and the metrics derived from them.

Missing or out-of-order stages suggest bot traffic or lost events. Such sessions are retained
and flagged as invalid, and all conversion metrics count valid sessions only.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import (
    band,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
)
from cartwise.functions.expressions import named
from cartwise.functions.utc import seconds_between
from cartwise.operators.events import STAGES
from cartwise.operators.groups import derive, summarise
from cartwise.operators.quantiles import cumulative_counts, quantile
from cartwise.operators.sessions import SESSION_TIMEOUT_SECONDS, session_summary

DECISION_WINDOW_SECONDS = 300

FUNNEL_COLUMNS = (
    "session_id",
    "visitorid",
    "session_start",
    "session_end",
    "session_duration_seconds",
    *(f"has_{stage}" for stage in STAGES),
    *(f"first_{stage}_time" for stage in STAGES),
    "invalid_reason",
    "valid_funnel",
)

# Reason codes and conditions for invalid funnels, in order of precedence.
INVALID_REASONS = {
    "TXN_WITHOUT_VIEW": "has_transaction > has_view",
    "TXN_WITHOUT_ADDTOCART": "has_transaction > has_addtocart",
    "TXN_BEFORE_ADDTOCART": "first_transaction_time < first_addtocart_time",
    "ADDTOCART_WITHOUT_VIEW": "has_addtocart > has_view",
    "ADDTOCART_BEFORE_VIEW": "first_addtocart_time < first_view_time",
}

# Inclusive upper bounds: valid sessions per visitor, and seconds from first view to purchase.
FREQUENCY_BANDS = {
    "One-time": 1,
    "Occasional": 3,
    "Regular": 10,
    "Power User": math.inf,
}
SPEED_BANDS = {"fast": 299, "medium": 1_800, "slow": math.inf}


def with_validity(sessions: DataFrame) -> DataFrame:
    """Add ``invalid_reason`` and ``valid_funnel``. Stages in the same second count as in order."""
    cases = " ".join(
        f"WHEN {rule} THEN '{reason}'" for reason, rule in INVALID_REASONS.items()
    )
    flagged_df = derive(sessions, invalid_reason=f"CASE {cases} END")
    return derive(flagged_df, valid_funnel="int(invalid_reason IS NULL)")


def funnel_table(events: DataFrame, gap_s: int = SESSION_TIMEOUT_SECONDS) -> DataFrame:
    """Return one row per session with its stage flags, first timestamp per stage, and validity."""
    return with_validity(session_summary(events, gap_s)).select(*FUNNEL_COLUMNS)


def filter_valid_sessions(funnels: DataFrame) -> DataFrame:
    """Return sessions with a valid funnel, the population used for conversion metrics."""
    return funnels.filter("valid_funnel = 1")


def reached_within_window(
    stage: str, window_s: int = DECISION_WINDOW_SECONDS
) -> Column:
    """Return whether a session reached ``stage`` within ``window_s`` seconds of its start."""
    return seconds_between("session_start", f"first_{stage}_time") <= window_s


def conversion_rates(funnels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute session counts, valid sessions per stage, and overall and stage-to-stage conversion rates."""
    counts = summarise(
        funnels,
        by,
        total_sessions="count(*)",
        valid_sessions="count_if(valid_funnel = 1)",
        **{
            f"with_{stage}": f"count_if(valid_funnel = 1 AND has_{stage} = 1)"
            for stage in STAGES
        },
    )
    return derive(
        counts,
        valid_session_conversion_pct=rounded_percent(
            "with_transaction", "valid_sessions"
        ),
        view_to_cart_pct_valid=rounded_percent("with_addtocart", "with_view"),
        cart_to_transaction_pct_valid=rounded_percent(
            "with_transaction", "with_addtocart"
        ),
    )


def segment_funnels(stage_flags: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute stage counts and conversion rates for each segment with at least one view.

    Expects one row per session and segment. A stage counts only if all earlier stages were reached,
    so counts never increase along the funnel.
    """
    counts = summarise(
        stage_flags.filter("has_view = 1"),
        by,
        view_sessions="count(*)",
        cart_sessions="sum(has_addtocart)",
        purchase_sessions="sum(has_addtocart * has_transaction)",
    )
    return derive(
        counts,
        view_to_cart_pct=rounded_percent("cart_sessions", "view_sessions"),
        cart_to_transaction_pct=rounded_percent("purchase_sessions", "cart_sessions"),
        conversion_pct=rounded_percent("purchase_sessions", "view_sessions"),
    )


def kpi_lock(funnels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the canonical KPIs that downstream analyses are reconciled against."""
    return conversion_rates(funnels, by).drop(*[f"with_{stage}" for stage in STAGES])


def _session_shares(sessions: DataFrame, category: Column) -> DataFrame:
    """Compute the count and percentage of sessions for each value of a low-cardinality column."""
    total_sessions = F.sum("sessions").over(Window.partitionBy())
    counts = summarise(sessions, [category], sessions="count(*)")
    return counts.withColumn(
        "pct_of_sessions", rounded_percent("sessions", total_sessions)
    )


def funnel_validity(funnels: DataFrame) -> DataFrame:
    """Count valid sessions, and invalid sessions by reason."""
    return _session_shares(
        funnels, F.expr("coalesce(invalid_reason, 'VALID') AS funnel_status")
    )


def funnel_dropoff(funnels: DataFrame) -> DataFrame:
    """Count valid sessions by the last stage they reached."""
    outcome = (
        F.when(F.expr("has_transaction = 1"), "Converted")
        .when(F.expr("has_addtocart = 1"), "Dropped after addtocart")
        .otherwise("Dropped after view")
    )
    return _session_shares(
        filter_valid_sessions(funnels), outcome.alias("funnel_outcome")
    )


def stage_counts(
    funnels: DataFrame, window_s: int = DECISION_WINDOW_SECONDS
) -> DataFrame:
    """Count valid sessions and drop-off at each stage of the ``full`` and ``early`` funnels.

    The early funnel includes views and carts from the first ``window_s`` seconds only, but purchases
    at any time, so each stage's count is capped at the previous stage's.
    """
    all_sessions = F.lit(True)
    has_purchase = F.expr("has_transaction = 1")
    conditions = {
        "full": [all_sessions, *[F.expr(f"has_{stage} = 1") for stage in STAGES]],
        "early": [
            all_sessions,
            *[reached_within_window(stage, window_s) for stage in STAGES[:-1]],
            has_purchase,
        ],
    }
    counts = {
        funnel: F.array(*map(F.count_if, predicates))
        for funnel, predicates in conditions.items()
    }
    steps = (
        summarise(filter_valid_sessions(funnels), **counts)
        .unpivot([], list(counts), "funnel", "reached")
        .selectExpr(
            "funnel", "reached[0] AS everyone", "posexplode(reached) AS (step, count)"
        )
    )
    step_window = Window.partitionBy("funnel").orderBy("step")
    previous_count = F.lag("sessions").over(step_window)
    dropoff = previous_count - F.col("sessions")
    return steps.withColumn("sessions", F.min("count").over(step_window)).select(
        "funnel",
        F.get(F.lit(["session", *STAGES]), "step").alias("stage"),
        "sessions",
        percent("sessions", "everyone").alias("pct_of_sessions"),
        dropoff.alias("lost"),
        percent(dropoff, previous_count).alias("lost_pct"),
    )


def behaviour_by_outcome(funnels: DataFrame) -> DataFrame:
    """Compute the mean duration and event count of valid sessions with and without a purchase."""
    session_count = F.count("*")
    return summarise(
        filter_valid_sessions(funnels),
        ["has_transaction"],
        sessions=session_count,
        avg_session_minutes=rounded_ratio(
            F.sum("session_duration_seconds"), session_count * 60
        ),
        avg_events_per_session=rounded_ratio(F.sum("total_events"), session_count),
    )


def conversion_speed(funnels: DataFrame) -> DataFrame:
    """Summarise the time from first view to cart to purchase, per speed band and for ``all``."""
    durations = {
        "to_cart": seconds_between("first_view_time", "first_addtocart_time"),
        "to_buy": seconds_between("first_view_time", "first_transaction_time"),
    }
    conversions = (
        filter_valid_sessions(funnels)
        .filter("has_transaction = 1")
        .select(*named(durations))
    )
    banded_df = conversions.withColumn(
        "band", F.explode(F.array(band("to_buy", SPEED_BANDS), F.lit("all")))
    )
    return summarise(
        cumulative_counts(banded_df, "to_buy", ["band"], sums={"to_cart": "to_cart"}),
        ["band"],
        sessions="sum(n)",
        avg_minutes_to_convert="sum(value * n) / sum(n) / 60",
        median_minutes_to_convert=quantile(0.5) / 60,
        avg_view_to_cart_seconds="sum(to_cart) / sum(n)",
        avg_cart_to_purchase_seconds="sum(value * n - to_cart) / sum(n)",
    )


def visitor_frequency(funnels: DataFrame) -> DataFrame:
    """Group visitors into frequency bands by their number of valid sessions."""
    visitors = summarise(
        filter_valid_sessions(funnels), ["visitorid"], visits="count(*)"
    )
    bands = summarise(
        visitors,
        [band("visits", FREQUENCY_BANDS).alias("band")],
        visitors="count(*)",
        sessions="sum(visits)",
    )
    global_window = (
        Window.partitionBy()
    )  # At most four bands, so a single partition is safe.
    return bands.select(
        "band",
        "visitors",
        percent("visitors", F.sum("visitors").over(global_window)).alias(
            "pct_of_visitors"
        ),
        "sessions",
        ratio("sessions", "visitors").alias("avg_sessions"),
    )
