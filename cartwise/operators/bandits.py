"""Log analysis for multi-armed bandit campaigns, which shift traffic towards their best arm."""

from pyspark.sql import DataFrame

from cartwise.functions.arithmetic import to_fixed_point
from cartwise.operators.groups import join_group_summary, broadcast_if_small, summarise
from cartwise.operators.ordered import with_rank, trailing_mean
from cartwise.sources.scratch import checkpoint


def get_completed_pulls(log: DataFrame) -> DataFrame:
    """Deduplicate pulls and drop those whose reward is still pending."""
    pulls = log.select("pull_id", "campaign", "arm", "pulled_at", "reward")
    return pulls.filter("reward IS NOT NULL").distinct()


def arm_report(pulls: DataFrame) -> DataFrame:
    """Return each arm's success rate, Beta posterior under a uniform prior, and ``regret`` per pull.

    The best arm has the highest observed success rate. Ties are broken by arm name, ascending.
    """
    arm_stats = summarise(
        pulls,
        ["campaign", "arm"],
        pulls="count(*)",
        successes="sum(reward)",
        success_rate="sum(reward) / count(*)",
    )
    campaign_stats = summarise(
        arm_stats,
        ["campaign"],
        campaign_pulls="sum(pulls)",
        best_rate="max(success_rate)",
        best_arm="min_by(arm, struct(-success_rate, arm))",
    )
    return join_group_summary(arm_stats, campaign_stats, ["campaign"]).selectExpr(
        *arm_stats.columns,
        "pulls / campaign_pulls AS pull_share",
        "1 + successes AS posterior_alpha",
        "1 + pulls - successes AS posterior_beta",
        "arm = best_arm AS is_best",
        "best_rate - success_rate AS regret",
    )


def regret_curve(pulls: DataFrame, window_size: int = 50) -> DataFrame:
    """Return cumulative regret at each pull and the best arm's share of the last ``window_size`` pulls."""
    pulls = checkpoint(pulls)
    arm_stats = arm_report(pulls).selectExpr(
        "campaign", "arm", "int(is_best) AS is_best", "regret"
    )
    with_regret = pulls.join(broadcast_if_small(arm_stats), ["campaign", "arm"])
    ranked = with_rank(
        with_regret,
        ["pulled_at", "pull_id"],
        ["campaign"],
        {"regret": to_fixed_point("regret")},
    )
    return trailing_mean(
        ranked, "is_best", window_size, "rank", ["campaign"]
    ).selectExpr(
        "pull_id",
        "campaign",
        "arm",
        "rank AS pull_number",
        "double(regret_so_far) AS cumulative_regret",
        "trailing_mean AS best_arm_share",
    )
