"""DuckDB SQL reference queries for the feature jobs."""

from cartwise.operators import features
from cartwise.plans.catalogue_sql import PRICE_AS_OF, TREE, VERSIONS, as_of_join_sql
from cartwise.plans.shared_sql import FEATURES, SESSIONS, quantile

_HOLDOUT_SPLIT_EXPR = (
    "if(session_start >= max(session_start) OVER () - INTERVAL 14 DAY, 'test', 'train')"
)

BUILD_ML_FEATURES = f"WITH {FEATURES} SELECT * FROM features"

PREFIX_FEATURES = f"WITH {FEATURES} SELECT session_id, {', '.join(features.ACTIVITY_FEATURES)} FROM features"

TEMPORAL_FEATURES = f"""
WITH {FEATURES}
SELECT session_id, session_start + INTERVAL 300 SECOND AS decision_time,
       {", ".join(features.CALENDAR_FEATURES)}
FROM features
"""

VISITOR_HISTORY_FEATURES = f"""
WITH {FEATURES} SELECT session_id, visitorid, {", ".join(features.HISTORY_FEATURES)} FROM features
"""

TIME_SPLITS = f"""
WITH {SESSIONS},
starts AS (SELECT list_sort(list(epoch(session_start))) AS seconds FROM valid_sessions),
divided AS (
    SELECT session_id, target,
           if(epoch(session_start) < (SELECT {quantile("seconds", 4, 5)} FROM starts), 'train', 'test')
               AS quantile_split,
           {_HOLDOUT_SPLIT_EXPR} AS holdout_split
    FROM valid_sessions
)
SELECT *, count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS balanced_weight,
       if(target = 1, sum(1 - target) OVER () / nullif(sum(target) OVER (), 0), 1) AS positive_weight
FROM divided WHERE holdout_split = 'train'
UNION ALL
SELECT *, NULL, NULL FROM divided WHERE holdout_split = 'test'
"""


def _ordinal_encode_sql(name: str) -> str:
    train_categories = (
        f"(SELECT list_sort(list(DISTINCT {name})) FROM divided WHERE split = 'train')"
    )
    return f"coalesce(list_position({train_categories}, {name}) - 1, len({train_categories})) AS {name}"


def _z_score_sql(name: str) -> str:
    mean, stddev, min_value, max_value = (
        f"{agg}({name}) FILTER (split = 'train') OVER ()"
        for agg in ("avg", "stddev_pop", "min", "max")
    )
    return f"({name} - {mean}) / if({min_value} = {max_value}, 1, {stddev}) AS {name}"


ENCODE_FEATURES = f"""
WITH {FEATURES},
divided AS (SELECT *, {_HOLDOUT_SPLIT_EXPR} AS split FROM features),
coded AS (SELECT * REPLACE ({", ".join(map(_ordinal_encode_sql, features.CATEGORICAL_FEATURES))}) FROM divided)
SELECT session_id, split, {", ".join(map(_z_score_sql, features.FEATURES))} FROM coded
"""

BUILD_ITEM_RECENCY_FEATURES = f"""
WITH {SESSIONS}, {VERSIONS}, {TREE},
seen AS (
    SELECT session_id, session_start, e.itemid, categoryid_then.whole AS categoryid, {PRICE_AS_OF} AS price
    FROM numbered e {as_of_join_sql("categoryid")} {as_of_join_sql("price")} JOIN valid_sessions USING (session_id)
    WHERE early AND event_type != 'transaction'
),
described AS (
    SELECT session_id, count(DISTINCT itemid) AS items, count(DISTINCT categoryid) AS categories,
           avg(price) AS mean_price,
           max((SELECT count(*) FROM events_clean v
                WHERE v.itemid = seen.itemid AND event_type = 'view' AND event_datetime < session_start
           )) AS views
    FROM seen GROUP BY 1
),
favourites AS (
    SELECT session_id, categoryid FROM seen WHERE categoryid IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, categoryid) = 1
)
SELECT s.session_id, target, coalesce(items, 0) AS items_seen, coalesce(categories, 0) AS categories_seen,
       categoryid AS main_categoryid, root_category_id, mean_price, coalesce(d.views, 0) AS max_item_views,
       date_diff('second', visit.event_datetime, session_start) AS seconds_since_last_visit,
       date_diff('second', purchase.event_datetime, session_start) AS seconds_since_last_purchase
FROM valid_sessions s
LEFT JOIN described d USING (session_id) LEFT JOIN favourites USING (session_id)
LEFT JOIN tree USING (categoryid)
ASOF LEFT JOIN events_clean visit ON visit.visitorid = s.visitorid AND visit.event_datetime < session_start
ASOF LEFT JOIN (FROM events_clean WHERE event_type = 'transaction') purchase
  ON purchase.visitorid = s.visitorid AND purchase.event_datetime < session_start
"""
