"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The queries define each job's expected output as simply as possible, using unpartitioned windows,
sorted lists and brute-force joins. They are meant for validation on small inputs, not for production.
"""

EVENTS = """
events_clean AS (
    SELECT visitorid, event_ts_ms, make_timestamp((event_ts_ms + 500) // 1000 * 1000000) AS event_datetime,
           lower(event) AS event_type, itemid, transactionid,
           make_timestamp(epoch_us(load_timestamp)) AS load_timestamp
    FROM events_raw
    WHERE visitorid IS NOT NULL AND event_ts_ms > 0
      AND lower(event) IN ('view', 'addtocart', 'transaction')
)"""


def build_session_ctes(events_table: str) -> str:
    """Build the ``numbered``, ``sessions`` and ``valid_sessions`` CTEs from a table of clean events."""
    return f"""
ordered AS (
    SELECT *, row_number() OVER visit AS nth,
           coalesce(date_diff('second', lag(event_datetime) OVER visit, event_datetime) > 1800, true) AS opens
    FROM {events_table}
    WINDOW visit AS (
        PARTITION BY visitorid ORDER BY event_ts_ms, event_type, itemid NULLS FIRST, transactionid NULLS FIRST
    )
),
sequenced AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY visitorid ORDER BY nth)::BIGINT AS session_seq FROM ordered
),
numbered AS (
    SELECT *, visitorid || '_' || session_seq AS session_id,
           row_number() OVER visit AS event_order_in_session,
           date_diff('second', min(event_datetime) OVER visit, event_datetime) <= 300 AS early
    FROM sequenced
    WINDOW visit AS (PARTITION BY visitorid, session_seq ORDER BY nth)
),
counted AS (
    SELECT session_id, visitorid, min(event_datetime) AS session_start, max(event_datetime) AS session_end,
           count(*) AS total_events,
           count(*) FILTER (event_type = 'view') AS views,
           count(*) FILTER (event_type = 'addtocart') AS addtocarts,
           count(*) FILTER (event_type = 'transaction') AS transactions,
           count(*) FILTER (event_type = 'view' AND early) AS views_so_far,
           count(*) FILTER (event_type = 'addtocart' AND early) AS addtocarts_so_far,
           min(event_datetime) FILTER (event_type = 'view') AS first_view_time,
           min(event_datetime) FILTER (event_type = 'addtocart') AS first_addtocart_time,
           min(event_datetime) FILTER (event_type = 'transaction') AS first_transaction_time
    FROM numbered GROUP BY ALL
),
sessions AS (
    SELECT *, date_diff('second', session_start, session_end) AS session_duration_seconds,
           (views > 0)::INT AS has_view, (addtocarts > 0)::INT AS has_addtocart,
           (transactions > 0)::INT AS has_transaction,
           CASE WHEN transactions > 0 AND views = 0 THEN 'TXN_WITHOUT_VIEW'
                WHEN transactions > 0 AND addtocarts = 0 THEN 'TXN_WITHOUT_ADDTOCART'
                WHEN first_transaction_time < first_addtocart_time THEN 'TXN_BEFORE_ADDTOCART'
                WHEN addtocarts > 0 AND views = 0 THEN 'ADDTOCART_WITHOUT_VIEW'
                WHEN first_addtocart_time < first_view_time THEN 'ADDTOCART_BEFORE_VIEW'
           END AS invalid_reason,
           (invalid_reason IS NULL)::INT AS valid_funnel
    FROM counted
),
valid_sessions AS (SELECT *, has_transaction AS target FROM sessions WHERE valid_funnel = 1)"""


SESSIONS = f"{EVENTS},{build_session_ctes('events_clean')}"

FEATURES = f"""{SESSIONS},
history AS (
    SELECT *, session_start + INTERVAL 300 SECOND AS decision_time,
           views_so_far + addtocarts_so_far AS events_so_far,
           row_number() OVER visits - 1 AS user_session_count,
           (sum(target) OVER visits - target)::BIGINT AS user_past_conversions
    FROM valid_sessions
    WINDOW visits AS (PARTITION BY visitorid ORDER BY session_start)
),
features AS (
    SELECT session_id, visitorid, session_start, target, events_so_far, views_so_far, addtocarts_so_far,
           events_so_far / 6 AS event_density,
           views_so_far / (events_so_far + 1) AS view_ratio,
           addtocarts_so_far / (events_so_far + 1) AS cart_ratio,
           0.6::DOUBLE * events_so_far + 0.4 * event_density AS engagement_score,
           (events_so_far <= 1)::INT AS is_bounce,
           (views_so_far > 0)::INT + (addtocarts_so_far > 0)::INT AS funnel_depth_prefix,
           (addtocarts_so_far > 0)::INT AS reached_cart_prefix,
           coalesce(first_addtocart_time <= decision_time, false)::INT AS cart_within_window,
           hour(decision_time)::INT AS hour, (isodow(decision_time) - 1)::INT AS day_of_week,
           day(decision_time)::INT AS day_of_month, week(decision_time)::INT AS week_of_year,
           month(decision_time)::INT AS month, (day_of_week >= 5)::INT AS is_weekend,
           (hour BETWEEN 9 AND 17)::INT AS is_business_hours,
           CASE WHEN hour < 5 OR hour > 20 THEN 'night' WHEN hour < 12 THEN 'morning'
                WHEN hour < 17 THEN 'afternoon' ELSE 'evening' END AS part_of_day,
           user_session_count, user_past_conversions,
           coalesce(user_past_conversions / nullif(user_session_count, 0), 0) AS user_conversion_rate_past,
           CASE WHEN user_session_count > 10 THEN 'power' WHEN user_session_count > 2 THEN 'regular'
                WHEN user_session_count > 0 THEN 'casual' ELSE 'new' END AS user_type,
           (user_session_count = 0)::INT AS is_first_session
    FROM history
)"""

SCORES = """
scores AS (
    SELECT *, conversion_prob AS score, count(*) OVER model AS n, sum(target) OVER model AS positives,
           row_number() OVER best_first AS score_rank, sum(target) OVER best_first::BIGINT AS hits
    FROM score_log
    WHERE conversion_prob BETWEEN 0 AND 1
    WINDOW model AS (PARTITION BY model_name),
           best_first AS (PARTITION BY model_name ORDER BY conversion_prob DESC, session_id)
)"""


def round_ratio_half_up(numerator: str, denominator: str, places: int = 2) -> str:
    """Return SQL that rounds an exact integer ratio half up, or is null when ``denominator`` is 0."""
    return f"(({numerator})::HUGEINT * {10 ** (places + 1)} // nullif({denominator}, 0) + 5) // 10 / {10**places}"


def quantile(sorted_list: str, numerator: str | int, denominator: int) -> str:
    """Return SQL for the linearly interpolated quantile of a sorted list."""
    position = f"((len({sorted_list}) - 1) * {numerator})"
    lower, upper = (
        f"{sorted_list}[{position} // {denominator} + {offset}]" for offset in (1, 2)
    )
    return f"({lower} + {position} % {denominator} / {denominator} * coalesce({upper} - {lower}, 0))"


def quantile_edges(sorted_list: str, num_bins: int) -> str:
    """Return SQL for the distinct edges of equal-frequency bins over a sorted list."""
    return f"list_sort(list_distinct([{quantile(sorted_list, 'i', num_bins)} FOR i IN range({num_bins + 1})]))"


def bin_number(value: str, edges: str) -> str:
    """Return SQL for a value's bin number. Bins are right-closed, and the first includes the lowest edge."""
    return f"(1 + len([edge FOR edge IN {edges}[2:] IF edge < {value}]))::INT"


def _zero_tiny_p_value(p_value: str) -> str:
    return f"[if(p < 1e-12, 0, p) FOR p IN [{p_value}]][1]"


def _integrate_upper_tail(start: str, density: str, steps: int = 20_000) -> str:
    """Return SQL that integrates a density in ``x`` from ``start`` to infinity with the midpoint rule."""
    midpoints = f"[(i + 0.5::DOUBLE) / {steps} FOR i IN range({steps})]"
    nodes = f"[{{x: {start} + s / (1 - s), width: 1 / pow(1 - s, 2) / {steps}}} FOR s IN {midpoints}]"
    return _zero_tiny_p_value(
        f"list_sum([node.width * {density.format(x='node.x')} FOR node IN {nodes}])"
    )


def normal_tail(z: str, sides: int = 1) -> str:
    """Return SQL for the standard normal upper-tail probability, multiplied by ``sides``."""
    return _integrate_upper_tail(
        z, f"{sides} * exp(-pow({{x}}, 2) / 2) / sqrt(2 * pi())"
    )


def student_t_tails(t: str, degrees: str) -> str:
    """Return SQL for the two-sided p-value of Student's t distribution."""
    dof = f"greatest({degrees}, 1)"
    scale = f"exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt({dof} * pi())"
    return _integrate_upper_tail(
        f"abs({t})", f"2 * {scale} * pow(1 + pow({{x}}, 2) / {dof}, -({dof} + 1) / 2)"
    )


def chi_square_tail(statistic: str, degrees: str) -> str:
    """Return SQL for the chi-square p-value, computed as the chi upper tail at ``sqrt(statistic)``."""
    dof = f"greatest({degrees}, 1)"
    log_density = f"({dof} - 1) * ln({{x}}) - pow({{x}}, 2) / 2 - ({dof} / 2 - 1) * ln(2) - lgamma({dof} / 2)"
    return _integrate_upper_tail(f"sqrt({statistic})", f"exp({log_density})")


def kolmogorov_tail(x: str) -> str:
    """Return SQL for the asymptotic Kolmogorov tail probability, using its alternating series.

    Below 0.15 the probability is 1 to 12 decimal places, so the series is skipped.
    """
    series = f"2 * list_sum([pow(-1, k - 1) * exp(-2 * pow(k * ({x}), 2)) FOR k IN range(1, 101)])"
    return f"if({x} < 0.15, 1, {_zero_tiny_p_value(series)})"
