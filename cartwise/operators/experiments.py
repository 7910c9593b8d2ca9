"""A/B test sample size planning, variant assignment and analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.expressions import Expression, named
from cartwise.functions.tails import is_significant, normal_upper_tail
from cartwise.functions.utc import days_between_inclusive
from cartwise.operators.features import LABEL
from cartwise.operators.groups import join_group_summary, derive, summarise
from cartwise.operators.significance import wilson_interval
from cartwise.operators.splits import SEED, seeded_hash

CONTROL, TREATMENT = "Control", "Treatment"
MAX_SAMPLE = 10_000

# Sum of the z-scores for a two-sided alpha of 0.05 and a power of 0.8: to six decimal places for the
# arcsine formula, and the conventional 1.96 + 0.84 for the pooled formula.
ARCSINE_Z_SUM = 2.801585
POOLED_Z_SUM = 2.8


def filter_cart_intent(features: DataFrame, abandoners_only: bool = False) -> DataFrame:
    """Return sessions with an add-to-cart by decision time, optionally only those that did not convert."""
    cart_sessions = features.filter("cart_within_window = 1")
    return cart_sessions.filter(F.col(LABEL) == 0) if abandoners_only else cart_sessions


def with_propensity(audience: DataFrame, column: str = "engagement_score") -> DataFrame:
    """Add the treatment ``propensity``: 0.5 plus 0.05 times the z-score of ``column``, clipped to [0.4, 0.6]."""
    stddev = F.when(F.min(column) < F.max(column), F.stddev_samp(column))
    z_score = F.coalesce(
        (F.col(column) - F.col("_mean")) / F.col("_spread"), F.lit(0.0)
    )
    propensity = F.greatest(F.lit(0.4), F.least(F.lit(0.6), 0.5 + 0.05 * z_score))
    joined_df = join_group_summary(
        audience, summarise(audience, _mean=F.avg(column), _spread=stddev)
    )
    return joined_df.select(*audience.columns, propensity.alias("propensity"))


def assign_variants(
    units: DataFrame,
    key: str = "visitorid",
    sample_size: int = MAX_SAMPLE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``variant_name``, and flag a uniform sample of at most ``sample_size`` units as ``in_sample``.

    Assignment depends only on the unique key and the seed, so a unit always gets the same variant.
    """
    sample_key = F.struct(seeded_hash(key, "sample", seed).alias("number"), key)
    sampled_keys = (
        units.select(sample_key.alias("ticket")).orderBy("ticket").limit(sample_size)
    )
    return join_group_summary(
        units, summarise(sampled_keys, last_drawn="max(ticket)")
    ).select(
        *units.columns,
        F.when(seeded_hash(key, "variant", seed) < 0, CONTROL)
        .otherwise(TREATMENT)
        .alias("variant_name"),
        F.coalesce(sample_key <= F.col("last_drawn"), F.lit(False)).alias("in_sample"),
    )


def sample_size_plan(
    sessions: DataFrame,
    segment_col: str,
    lift_percents: Sequence[int] = (5, 10, 15),
    period_days: int | None = None,
) -> DataFrame:
    """Estimate the sessions per arm and days needed to detect each relative lift, per segment and for ``all``.

    Sample sizes are computed with both Cohen's arcsine effect size and the pooled-variance formula, and
    are null where the target rate would be 0 or above 1. Daily traffic is averaged over the sessions'
    date range unless ``period_days`` overrides it. ``segment_col`` should have low cardinality.
    """
    segments = sessions.rollup(segment_col).agg(
        F.when(F.grouping(segment_col) == 1, "all")
        .otherwise(F.col(segment_col))
        .alias("_segment"),
        F.count("*").alias("sessions"),
        F.sum(LABEL).alias("conversions"),
        days_between_inclusive(F.min("session_start"), F.max("session_start")).alias(
            "days"
        ),
    )
    period = (
        F.lit(period_days) if period_days else F.max("days").over(Window.partitionBy())
    )
    baselines = derive(
        segments,
        base_rate="conversions / sessions",
        daily_sessions=F.col("sessions") / period,
    )
    scenarios = baselines.withColumn("lift_pct", F.explode(F.lit(list(lift_percents))))

    is_feasible = F.expr(
        "conversions > 0 AND conversions * (100 + lift_pct) <= 100 * sessions"
    )
    base_rate = F.col("base_rate")
    target_rate = F.when(
        is_feasible, F.expr("least(base_rate * (1 + lift_pct / 100), 1)")
    )
    cohens_h = 2 * (F.asin(F.sqrt(target_rate)) - F.asin(F.sqrt(base_rate)))
    pooled_rate = (base_rate + target_rate) / 2
    sample_sizes = {
        "arcsine": 2 * (ARCSINE_Z_SUM / cohens_h) ** 2,
        "pooled": 2
        * POOLED_Z_SUM**2
        * pooled_rate
        * (1 - pooled_rate)
        / (target_rate - base_rate) ** 2,
    }
    daily_sessions = F.col("daily_sessions")
    return scenarios.select(
        F.col("_segment").alias("segment"),
        "lift_pct",
        "sessions",
        "base_rate",
        "daily_sessions",
        *[F.ceil(size).alias(f"n_{method}") for method, size in sample_sizes.items()],
        *[
            F.ceil(2 * size / daily_sessions).alias(f"days_{method}")
            for method, size in sample_sizes.items()
        ],
    )


def experiment_units(exposures: DataFrame) -> DataFrame:
    """Aggregate control and treatment exposures to one row per experiment and visitor.

    The variant, device and ``exposed_at`` come from the earliest exposure; a conversion on any exposure counts.
    """
    valid_exposures = exposures.filter(
        F.isnotnull("visitorid") & F.col("variant_name").isin(CONTROL, TREATMENT)
    )
    units = summarise(
        valid_exposures,
        ["experiment", "visitorid"],
        earliest=F.min(F.struct("exposed_at", "exposure_id", "variant_name", "device")),
        last_exposed_at="max(exposed_at)",
        converted="max(outcome <=> 1)",
    )
    return units.select(
        "experiment", "visitorid", "earliest.*", "last_exposed_at", "converted"
    )


def arm_totals(
    units: DataFrame, by: Sequence[str], **extra_aggs: Expression
) -> DataFrame:
    """Return each arm's units, conversions and rate as columns, plus the exposure period and ``extra_aggs``."""
    aggs = {
        "first_exposure": F.min("exposed_at"),
        "last_exposure": F.max("last_exposed_at"),
    }
    for variant in (CONTROL, TREATMENT):
        n_units = f"count_if(variant_name = '{variant}')"
        conversions = f"count_if(variant_name = '{variant}' AND converted)"
        arm_aggs = {
            "units": n_units,
            "conversions": conversions,
            "rate": f"try_divide({conversions}, {n_units})",
        }
        aggs |= {f"{variant.lower()}_{name}": expr for name, expr in arm_aggs.items()}
    return summarise(units, by, **aggs, **extra_aggs)


def ab_test_readout(
    units: DataFrame, by: Sequence[str] = ("experiment",), **extra_aggs: Expression
) -> DataFrame:
    """Compute rates with Wilson intervals, lift, and a one-sided pooled z-test for treatment > control."""
    columns = {}
    for arm in (CONTROL.lower(), TREATMENT.lower()):
        columns |= {
            f"{arm}_{name}": F.col(f"{arm}_{name}")
            for name in ("units", "conversions", "rate")
        }
        interval = wilson_interval(f"{arm}_conversions", f"{arm}_units")
        columns[f"{arm}_low"], columns[f"{arm}_high"] = interval
    pooled_rate = "try_divide(control_conversions + treatment_conversions, control_units + treatment_units)"
    inv_n_sum = "try_divide(1, control_units) + try_divide(1, treatment_units)"
    columns |= {
        "lift_points": F.expr("100 * (treatment_rate - control_rate)"),
        "lift_pct": F.expr("100 * (try_divide(treatment_rate, control_rate) - 1)"),
        "z_score": F.expr(
            f"try_divide(treatment_rate - control_rate, sqrt({pooled_rate} * (1 - {pooled_rate}) * ({inv_n_sum})))"
        ),
    }
    return (
        arm_totals(units, by, **extra_aggs)
        .select(*by, *named(columns), *extra_aggs)
        .withColumn("p_value", normal_upper_tail("z_score"))
        .select(
            *by,
            *columns,
            "p_value",
            is_significant("p_value").alias("significant"),
            *extra_aggs,
        )
    )
