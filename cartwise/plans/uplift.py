"""Jobs for uplift modelling and profit-based offer targeting."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.concurrency import run_concurrently
from cartwise.models.uplift import UpliftModel, build_trial_population
from cartwise.operators import experiments, profiling, splits, uplift
from cartwise.operators.features import LABEL
from cartwise.operators.groups import conversion_by
from cartwise.plans._inputs import read_events, read_features
from cartwise.sources.scratch import checkpoint
from cartwise.sources.store import TableStore
from cartwise.sources.tables import read_table

UPLIFT_SCORE_COLUMNS = (
    "contact_id",
    "session_id",
    "treatment",
    "outcome",
    "split",
    "pred_control",
    "pred_treated",
    "uplift_score",
)


def _read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return uplift.with_uplift(read_table(spark, data_dir, "offer_log"))


def cart_abandoner_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return sessions with an early add-to-cart and no purchase, along with their treatment propensity."""
    cart_intent_df = experiments.filter_cart_intent(read_features(spark, data_dir))
    cart_intent_df = checkpoint(
        cart_intent_df.select("session_id", "visitorid", "engagement_score", LABEL)
    )
    TableStore(spark, output_dir).report(
        cart_intent=conversion_by(cart_intent_df, [], LABEL)
    )
    return experiments.with_propensity(
        cart_intent_df.filter(f"{LABEL} = 0").drop(LABEL)
    )


def train_uplift_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train uplift models on the logged offer trial and score its cart abandoners."""
    contacts_df = read_table(spark, data_dir, "contact_log")
    eligible_df = build_trial_population(contacts_df, read_events(spark, data_dir))
    trial_df = checkpoint(
        splits.split_stratified(eligible_df, "contact_id", ["treatment"])
    )

    store = TableStore(spark, output_dir)
    model = UpliftModel.fit(trial_df.filter("split = 'train'"))
    scored_df = store.replace(
        "uplift_scores", model.score(trial_df).select(*UPLIFT_SCORE_COLUMNS)
    )
    test_df = scored_df.filter("split = 'test'")
    run_concurrently(
        spark,
        lambda: store.export("uplift_scores", scored_df, "csv"),
        lambda: store.report(uplift_segments=uplift.uplift_segments(test_df)),
        lambda: store.report(
            qini=uplift.qini_summary(uplift.qini_curve(test_df, "contact_id"))
        ),
        lambda: store.report(
            policy=uplift.policy_cutoff(uplift.treatment_policy(test_df, "contact_id"))
        ),
    )
    return scored_df


def uplift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment trial sessions by predicted uplift, from negative to strongly positive."""
    return uplift.uplift_segments(_read_offers(spark, data_dir))


def uplift_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empirical cumulative distribution of predicted uplift."""
    return profiling.ecdf(_read_offers(spark, data_dir), "uplift_score")


def qini_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the Qini curve, which shows how well predicted uplift ranks sessions by treatment effect."""
    curve_df = uplift.qini_curve(_read_offers(spark, data_dir))
    TableStore(spark, output_dir).report(qini=uplift.qini_summary(curve_df))
    return curve_df.drop("group_size")


def treatment_effect_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed effect, its significance and the predicted uplift per engagement quartile."""
    return uplift.effect_by_quantile(_read_offers(spark, data_dir), "engagement_score")


def treatment_policy(
    spark: SparkSession,
    data_dir: str,
    offer_cost: float = uplift.OFFER_COST,
    order_value: float = uplift.ORDER_VALUE,
) -> DataFrame:
    """Decide which sessions receive the offer to maximise expected profit."""
    return uplift.treatment_policy(
        _read_offers(spark, data_dir), cost=offer_cost, order_value=order_value
    )
