"""DuckDB reference queries for the data quality jobs."""

from cartwise.plans.shared_sql import EVENTS
from cartwise.sources.tables import RAW_TABLE_COLUMNS

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', count(*), count(*) - count({column}) FROM {table}"
    for table, columns in RAW_TABLE_COLUMNS.items()
    for column in columns
)

NULL_PROFILE = f"""
SELECT *, 100 * null_count / nullif(row_count, 0) AS null_pct,
       100 * (row_count - null_count) / nullif(row_count, 0) AS completeness_pct
FROM ({_NULL_COUNTS}) AS counts (table_name, column_name, row_count, null_count)
"""

DUPLICATE_KEY_REPORT = """
SELECT *, row_count - distinct_keys AS duplicate_rows,
       100 * duplicate_rows / nullif(row_count, 0) AS duplicate_pct
FROM (
    SELECT 'events_raw', count(*), count(DISTINCT (event_ts_ms, visitorid, event, itemid, transactionid))
    FROM events_raw
    UNION ALL
    SELECT 'item_properties_raw', count(*), count(DISTINCT (itemid, property)) FROM item_properties_raw
    UNION ALL
    SELECT 'category_tree_raw', count(*), count(DISTINCT categoryid) FROM category_tree_raw
) AS counts (table_name, row_count, distinct_keys)
"""

ROW_COUNTS = f"""
WITH {EVENTS}
SELECT 'events_raw' AS table_name, count(*) AS row_count FROM events_raw
UNION ALL SELECT 'item_properties_raw', count(*) FROM item_properties_raw
UNION ALL SELECT 'category_tree_raw', count(*) FROM category_tree_raw
UNION ALL SELECT 'events_clean', count(*) FROM events_clean
UNION ALL SELECT 'item_properties_clean', count(itemid || property) FROM item_properties_raw
"""

CLEANING_AUDIT = """
SELECT status, status IN ('view', 'addtocart', 'transaction') AS kept, count(*) AS row_count,
       100 * count(*) / (SELECT count(*) FROM events_raw) AS pct_of_rows,
       count(DISTINCT visitorid) AS distinct_visitors, count(DISTINCT itemid) AS distinct_items,
       min(event_ts_ms) AS first_ts_ms, max(event_ts_ms) AS last_ts_ms
FROM (
    SELECT *, CASE WHEN event_ts_ms <= 0 THEN 'bad_time' WHEN visitorid IS NULL THEN 'no_visitor'
                   WHEN lower(event) IN ('view', 'addtocart', 'transaction') THEN lower(event)
                   ELSE 'unknown_type' END AS status
    FROM events_raw
)
GROUP BY status
"""

EVENT_NAME_COUNTS = """
SELECT event, count(*) AS records, row_number() OVER commonest AS rank,
       100 * count(*) / sum(count(*)) OVER () AS pct,
       100 * sum(count(*)) OVER commonest / sum(count(*)) OVER () AS cumulative_pct
FROM events_raw GROUP BY event
WINDOW commonest AS (ORDER BY count(*) DESC, event)
"""
