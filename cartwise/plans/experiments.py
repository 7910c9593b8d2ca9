"""Jobs for planning, variant assignment and analysis of A/B tests and bandit campaigns."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import (
    bandits,
    business,
    experiments,
    features,
    funnels,
    guardrails,
    revenue,
)
from cartwise.operators.groups import summarise
from cartwise.operators.splits import SEED
from cartwise.operators.uplift import ORDER_VALUE
from cartwise.plans._inputs import read_events, read_funnels, read_properties
from cartwise.sources.scratch import checkpoint
from cartwise.sources.tables import read_table


def _read_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.experiment_units(read_table(spark, data_dir, "experiment_log"))


def _read_sessions_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.sessions_with_revenue(
        read_events(spark, data_dir), read_properties(spark, data_dir)
    )


def _read_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return bandits.get_completed_pulls(read_table(spark, data_dir, "bandit_log"))


def sample_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the required sample size and test duration per visitor type from observed traffic."""
    sessions = features.with_history_features(
        features.label_sessions(read_funnels(spark, data_dir))
    )
    return experiments.sample_size_plan(sessions, "user_type")


def assign_variants(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = experiments.MAX_SAMPLE,
    seed: int = SEED,
) -> DataFrame:
    """Assign cart-intent visitors to variants by seeded randomisation and draw the test sample."""
    cart_sessions = funnels.filter_valid_sessions(read_funnels(spark, data_dir)).filter(
        funnels.reached_within_window("addtocart")
    )
    visitors = checkpoint(
        summarise(cart_sessions, ["visitorid"], cart_sessions="count(*)")
    )
    return experiments.assign_variants(visitors, sample_size=sample_size, seed=seed)


def ab_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitor-level conversion rates, confidence intervals, lift and significance per test."""
    return experiments.ab_test_readout(_read_units(spark, data_dir))


def experiment_roi(
    spark: SparkSession,
    data_dir: str,
    order_value: float = ORDER_VALUE,
    contact_cost: float = business.CONTACT_COST,
) -> DataFrame:
    """Project monthly and annual profit from each test's observed lift, overall and per device."""
    return business.experiment_roi(
        _read_units(spark, data_dir), order_value, contact_cost
    )


def experiment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clickstream funnels across each test's arms from first exposure onwards, as a guardrail."""
    return guardrails.experiment_funnel(
        _read_units(spark, data_dir), read_funnels(spark, data_dir)
    )


def experiment_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a treatment worsens bounce rate, cart abandonment, session duration or revenue."""
    sessions = _read_sessions_with_revenue(spark, data_dir)
    return guardrails.experiment_guardrails(_read_units(spark, data_dir), sessions)


def ab_test_heterogeneity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report A/B results and revenue by device and visitor type, and test for heterogeneity in lift."""
    sessions = _read_sessions_with_revenue(spark, data_dir)
    return guardrails.ab_test_heterogeneity(_read_units(spark, data_dir), sessions)


def bandit_arm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the success rate and posterior of each arm in every bandit campaign."""
    return bandits.arm_report(_read_pulls(spark, data_dir)).drop("regret")


def bandit_regret_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative regret and the rolling share of best-arm pulls for each bandit campaign."""
    return bandits.regret_curve(_read_pulls(spark, data_dir))
