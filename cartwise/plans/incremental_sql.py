"""DuckDB reference queries for the state of the incremental tables after the final load."""

from cartwise.plans.catalogue_sql import LATEST
from cartwise.plans.sessions_sql import BUILD_SESSIONS

MERGE_LATE_SESSIONS = BUILD_SESSIONS

UPSERT_ITEM_PROPERTIES = (
    f"WITH {LATEST} SELECT itemid, property, value, event_ts_ms FROM latest"
)
