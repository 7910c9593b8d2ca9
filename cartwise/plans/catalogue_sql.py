"""DuckDB reference queries for the catalogue and category jobs."""

from cartwise.plans.shared_sql import EVENTS, SESSIONS, quantile

VERSIONS = r"""
versions AS (
    SELECT itemid, property, coalesce(value, '') AS value, event_ts_ms,
           regexp_full_match(value, ' *[+-]?[0-9]{1,15}(\.[0-9]+)? *') AS is_number,
           if(is_number, try_cast(split_part(value, '.', 1) AS BIGINT), NULL) AS whole
    FROM item_properties_raw WHERE itemid IS NOT NULL AND property IS NOT NULL
)"""

PRICE_AS_OF = """if(price_then.is_number AND try_cast(price_then.value AS DOUBLE) >= 0,
                   try_cast(price_then.value AS DOUBLE), NULL)"""

LATEST = f"""{VERSIONS},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY itemid, property) AS records FROM versions
    QUALIFY row_number() OVER (PARTITION BY itemid, property ORDER BY event_ts_ms DESC, value DESC) = 1
)"""

_TEXT_COLUMNS = ", ".join(
    f"max(value) FILTER (property = '{name}') AS {name}"
    for name in ("price", "title", "brand", "color", "size")
)

_ITEMS = f"""{LATEST},
items AS (
    SELECT itemid, max(whole) FILTER (property = 'categoryid') AS categoryid,
           coalesce(max(whole) FILTER (property = 'available'), 0) AS is_available, {_TEXT_COLUMNS}
    FROM latest GROUP BY itemid
)"""

TREE = """
tree AS (
    WITH RECURSIVE paths AS (
        SELECT categoryid, parentid, [categoryid] AS path
        FROM category_tree_raw WHERE coalesce(parentid, 0) = 0
        UNION ALL
        SELECT below.categoryid, below.parentid, list_append(path, below.categoryid)
        FROM paths JOIN category_tree_raw below ON nullif(below.parentid, 0) = paths.categoryid
    )
    SELECT *, path[1] AS root_category_id, (len(path) - 1)::INT AS category_level
    FROM paths WHERE len(path) <= 11
)"""


def as_of_join_sql(property_name: str) -> str:
    """Build an as-of join from events ``e`` to the property version at event time, aliased ``<property_name>_then``."""
    return f"""
ASOF LEFT JOIN (
    SELECT * FROM versions WHERE property = '{property_name}'
    QUALIFY row_number() OVER (PARTITION BY itemid, event_ts_ms ORDER BY value DESC) = 1
) AS {property_name}_then ON e.itemid = {property_name}_then.itemid AND e.event_ts_ms >= {property_name}_then.event_ts_ms"""


LATEST_ITEM_PROPERTIES = f"""
WITH {LATEST}
SELECT itemid, property, value, event_ts_ms, records, length(value) > 1000 AS is_long FROM latest
"""

PIVOT_ITEM_PROPERTIES = f"""
WITH {LATEST}
SELECT itemid, count(*)::INT AS property_count,
       map(list(property ORDER BY property), list(value ORDER BY property)) AS properties
FROM latest GROUP BY itemid
"""

PROPERTY_PARETO = """
SELECT property, records, property_rank, 100 * so_far / everything AS cumulative_pct,
       100 * so_far <= 80 * everything AS within_80, 100 * so_far <= 95 * everything AS within_95
FROM (
    SELECT property, count(*) AS records, row_number() OVER commonest AS property_rank,
           sum(count(*)) OVER commonest AS so_far, sum(count(*)) OVER () AS everything
    FROM item_properties_raw WHERE property IS NOT NULL GROUP BY property
    WINDOW commonest AS (ORDER BY count(*) DESC, property)
)
"""

BUILD_ITEM_FEATURES = f"WITH {_ITEMS} SELECT * FROM items"

CATALOGUE_PROFILE = f"""
WITH {_ITEMS}
SELECT categoryid, count(*) AS item_count, count(*) FILTER (is_available = 1) AS available_items,
       row_number() OVER (ORDER BY count(*) DESC, categoryid) AS size_rank, size_rank <= 15 AS is_top,
       (SELECT count(*) FROM items) AS total_items,
       (SELECT count(*) FROM items WHERE categoryid IS NULL) AS uncategorised_items,
       (SELECT count(*) FROM items WHERE is_available = 1) AS total_available
FROM items WHERE categoryid IS NOT NULL GROUP BY categoryid
"""

ITEM_POPULARITY = f"""
WITH {EVENTS}, {LATEST},
priced AS (
    SELECT itemid, max(try_cast(value AS DOUBLE)) FILTER (property = 'price' AND is_number) AS price
    FROM latest GROUP BY itemid
),
prices AS (SELECT list_sort(list(price)) AS ladder FROM priced WHERE price IS NOT NULL)
SELECT itemid,
       (SELECT count(*) FROM events_clean e WHERE e.itemid = priced.itemid AND event_type = 'view') AS views,
       price,
       CASE WHEN price <= (SELECT {quantile("ladder", 1, 3)} FROM prices) THEN 'low'
            WHEN price <= (SELECT {quantile("ladder", 2, 3)} FROM prices) THEN 'medium'
            WHEN price IS NOT NULL THEN 'high' END AS price_bucket
FROM priced
"""

EVENTS_WITH_ITEM_STATE = f"""
WITH {EVENTS}, {VERSIONS}
SELECT e.visitorid, e.event_ts_ms, e.event_type, e.itemid, categoryid_then.whole AS categoryid,
       if(available_then.value IS NULL, NULL, coalesce(available_then.whole, 0)) AS is_available,
       price_then.value AS price
FROM events_clean e {as_of_join_sql("categoryid")} {as_of_join_sql("available")} {as_of_join_sql("price")}
"""

BUILD_CATEGORY_TREE = f"WITH {TREE} SELECT * EXCLUDE (path) FROM tree"

CATEGORY_LEVEL_STATS = f"""
WITH {TREE}
SELECT category_level, count(*) AS categories, (SELECT count(*) FROM tree) AS total_categories,
       (SELECT count(*) FROM tree WHERE categoryid = root_category_id) AS root_categories,
       (SELECT max(category_level) FROM tree) AS max_depth,
       (SELECT count(*) FROM category_tree_raw ANTI JOIN tree USING (categoryid)) AS unplaced
FROM tree GROUP BY category_level
"""

_TOUCHES = f"""{SESSIONS}, {VERSIONS}, {TREE},
touches AS (
    SELECT DISTINCT session_id, target, categoryid_then.whole AS categoryid
    FROM numbered e {as_of_join_sql("categoryid")} JOIN valid_sessions USING (session_id)
    WHERE categoryid_then.whole IS NOT NULL
)"""

CATEGORY_CONVERSION = f"""
WITH {_TOUCHES}
SELECT categoryid, root_category_id, count(*) AS sessions, sum(target)::BIGINT AS conversions,
       avg(target) AS conv_rate
FROM touches LEFT JOIN tree USING (categoryid) GROUP BY ALL
"""

CATEGORY_SUBTREE_CONVERSION = f"""
WITH {_TOUCHES}
SELECT categoryid, category_level, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (target = 1) AS conversions,
       conversions / nullif(count(DISTINCT session_id), 0) AS conv_rate
FROM tree LEFT JOIN (
    SELECT session_id, target, unnest(path) AS categoryid FROM touches JOIN tree USING (categoryid)
) USING (categoryid)
GROUP BY 1, 2
"""
