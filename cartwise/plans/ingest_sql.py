"""DuckDB reference queries for the CSV ingestion jobs."""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _parse_feed_sql(feed: str, fields: dict[str, str], required: int) -> str:
    """Build the ``<feed>_lines`` CTE, which parses lines into typed fields and a ``good`` validity flag."""
    pattern = f"^{','.join([_CSV_FIELD_PATTERN] * len(fields))}$"
    extract_exprs = []
    cast_exprs = []
    checks = [f"regexp_matches(line_text, '{pattern}')"]
    for position, (name, sql_type) in enumerate(fields.items(), start=1):
        unquoted_expr = f"""regexp_replace(regexp_extract(line_text, '{pattern}', {position}), '^"(.*)"$', '\\1')"""
        extract_exprs.append(
            f"""nullif(replace({unquoted_expr}, '""', '"'), '') AS f{position}"""
        )
        cast_exprs.append(f"try_cast(f{position} AS {sql_type}) AS {name}")
        if sql_type == "BIGINT":
            integer_check = f"regexp_full_match(f{position}, '[+-]?[0-9]+')"
            checks.append(
                f"(f{position} IS NULL OR {integer_check} AND {name} IS NOT NULL)"
            )
        if position <= required:
            checks.append(f"f{position} IS NOT NULL")
    return f"""
{feed}_lines AS (
    SELECT file_name, line_no, {", ".join(cast_exprs)}, {" AND ".join(checks)} AS good
    FROM (SELECT *, {", ".join(extract_exprs)} FROM landing_lines)
    WHERE feed = '{feed}' AND line_no <> 1 AND line_text <> ''
)"""


_EVENT_FIELDS = {
    "event_ts_ms": "BIGINT",
    "visitorid": "BIGINT",
    "event": "VARCHAR",
    "itemid": "BIGINT",
    "transactionid": "BIGINT",
}
_PROPERTY_FIELDS = {
    "event_ts_ms": "BIGINT",
    "itemid": "BIGINT",
    "property": "VARCHAR",
    "value": "VARCHAR",
}

LOADED_TABLES = f"""
{_parse_feed_sql("events", _EVENT_FIELDS, required=3)},
{_parse_feed_sql("item_properties", _PROPERTY_FIELDS, required=3)},
{_parse_feed_sql("category_tree", {"categoryid": "BIGINT", "parentid": "BIGINT"}, required=1)},
events_raw AS (SELECT {", ".join(_EVENT_FIELDS)}, now() AS load_timestamp FROM events_lines WHERE good),
item_properties_raw AS (SELECT {", ".join(_PROPERTY_FIELDS)} FROM item_properties_lines WHERE good),
category_tree_raw AS (
    SELECT categoryid, parentid FROM category_tree_lines WHERE good
    QUALIFY row_number() OVER (PARTITION BY categoryid ORDER BY file_name, line_no) = 1
)"""

LOAD_RAW_TABLES = f"""
WITH {LOADED_TABLES},
stored AS (
    SELECT 'events' AS feed, count(*) AS loaded, (SELECT count(*) FROM events_lines) AS lines,
           2 * count(*) - count(itemid) - count(transactionid) AS null_fields
    FROM events_raw
    UNION ALL
    SELECT 'item_properties', count(*), (SELECT count(*) FROM item_properties_lines), count(*) - count(value)
    FROM item_properties_raw
    UNION ALL
    SELECT 'category_tree', count(*), (SELECT count(*) FROM category_tree_lines), count(*) - count(parentid)
    FROM category_tree_raw
)
SELECT feed, (SELECT count(DISTINCT file_name) FROM landing_lines l WHERE l.feed = stored.feed) AS files,
       loaded, lines - loaded AS rejected, null_fields
FROM stored
"""

LOAD_EVENTS_CSV = (
    f"WITH {LOADED_TABLES} SELECT * EXCLUDE (load_timestamp) FROM events_raw"
)

LOAD_ITEM_PROPERTIES_CSV = f"WITH {LOADED_TABLES} SELECT * FROM item_properties_raw"

LOAD_CATEGORY_TREE_CSV = f"WITH {LOADED_TABLES} SELECT * FROM category_tree_raw"
