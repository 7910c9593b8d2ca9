"""DuckDB reference query for the end-to-end pipeline."""

from cartwise.plans.catalogue_sql import TREE
from cartwise.plans.ingest_sql import LOADED_TABLES
from cartwise.plans.shared_sql import SESSIONS

RUN_ALL_STAGES = f"""
WITH {LOADED_TABLES}, {SESSIONS}, {TREE}
SELECT 'events_raw' AS stage, count(*) AS row_count FROM events_raw
UNION ALL SELECT 'item_properties_raw', count(*) FROM item_properties_raw
UNION ALL SELECT 'category_tree_raw', count(*) FROM category_tree_raw
UNION ALL SELECT 'events_clean', count(*) FROM events_clean
UNION ALL SELECT 'events_sessionized', count(*) FROM numbered
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'session_funnels', count(*) FROM sessions
UNION ALL SELECT 'kpi_lock', 1
UNION ALL SELECT 'category_tree_clean', count(*) FROM tree
UNION ALL SELECT 'item_features', count(DISTINCT itemid) FROM item_properties_raw
UNION ALL SELECT 'ml_features', count(*) FROM valid_sessions
UNION ALL SELECT 'test_predictions', count(*) FROM valid_sessions
          WHERE session_start >= (SELECT max(session_start) FROM valid_sessions) - INTERVAL 14 DAY
"""
