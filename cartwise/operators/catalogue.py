"""The item catalogue, derived from a change log of ``(time, item, property, value)`` rows.

Property names and values are case- and whitespace-sensitive, and are never trimmed or truncated.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import total
from cartwise.functions.numbers import parse_decimal, parse_integer_part
from cartwise.operators.groups import join_group_summary, derive, summarise
from cartwise.operators.ordered import join_as_of, with_rank
from cartwise.operators.quality import value_counts
from cartwise.operators.quantiles import cumulative_counts, quantile
from cartwise.sources.scratch import checkpoint

PROPERTY_KEY = ("itemid", "property")
LONG_VALUE_CHARACTERS = 1_000

# Properties exposed as item attributes. Numeric properties are parsed; the rest remain strings.
NUMERIC_PROPERTIES = ("categoryid", "available")
TEXT_PROPERTIES = ("price", "title", "brand", "color", "size")

# Sentinel for an unparseable category ID, since null means "unchanged". Valid IDs have at most 15 digits.
_UNPARSEABLE_SENTINEL = 10**18


def clean_item_properties(raw: DataFrame) -> DataFrame:
    """Drop rows with a null item ID or property, and replace null values with an empty string."""
    return raw.dropna(subset=list(PROPERTY_KEY)).selectExpr(
        *PROPERTY_KEY, "coalesce(value, '') AS value", "event_ts_ms"
    )


def property_cleaning_summary(raw: DataFrame) -> DataFrame:
    """Count raw rows, rows dropped by cleaning, and valid rows with a null or very long value."""
    is_valid = F.expr("itemid IS NOT NULL AND property IS NOT NULL")
    return summarise(
        raw,
        raw_rows="count(*)",
        dropped_rows=F.count_if(~is_valid),
        missing_values=F.count_if(is_valid & F.isnull("value")),
        long_values=F.count_if(is_valid & (F.length("value") > LONG_VALUE_CHARACTERS)),
    )


def latest_item_properties(properties: DataFrame) -> DataFrame:
    """Return the latest value for each item and property, breaking timestamp ties by greatest value."""
    latest_version = F.max(F.struct("event_ts_ms", "value"))
    latest = summarise(
        properties, PROPERTY_KEY, newest=latest_version, records="count(*)"
    )
    return latest.selectExpr(
        *PROPERTY_KEY,
        "newest.value",
        "newest.event_ts_ms",
        "records",
        f"length(newest.value) > {LONG_VALUE_CHARACTERS} AS is_long",
    )


def build_property_maps(latest_properties: DataFrame) -> DataFrame:
    """Return one row per item with a map of its current properties, for any number of property names."""
    return summarise(
        latest_properties,
        ["itemid"],
        property_count=F.count("*").cast("int"),
        properties=F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("property", "value")))
        ),
    )


def pivot_latest_properties(properties: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot to one row per item, with the latest value of each named property as a column."""
    version = F.struct("event_ts_ms", "value")
    agg_exprs = {
        name: F.max(F.when(F.col("property") == name, version))["value"]
        for name in names
    }
    return summarise(properties, ["itemid"], **agg_exprs)


def item_table(raw: DataFrame) -> DataFrame:
    """Return the current category, availability and text attributes of every item in the raw log.

    An unparseable latest value does not fall back to an older one.
    """
    pivoted = pivot_latest_properties(
        clean_item_properties(raw), (*NUMERIC_PROPERTIES, *TEXT_PROPERTIES)
    )
    return pivoted.select(
        "itemid",
        parse_integer_part(F.col("categoryid")).alias("categoryid"),
        F.coalesce(parse_integer_part(F.col("available")), F.lit(0)).alias(
            "is_available"
        ),
        *TEXT_PROPERTIES,
    )


def pivot_property_changes(properties: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot to one row per item and timestamp, with a column per named property (null if unchanged)."""
    agg_exprs = {
        name: F.max(F.when(F.col("property") == name, F.col("value"))) for name in names
    }
    return summarise(
        properties.filter(F.col("property").isin(*names)),
        ["itemid", "event_ts_ms"],
        **agg_exprs,
    )


def _parse_numeric_change(name: str, unreadable: int) -> Column:
    raw_value = F.col(name)
    return F.when(
        raw_value.isNotNull(),
        F.coalesce(parse_integer_part(raw_value), F.lit(unreadable)),
    )


def _join_properties_as_of(events: DataFrame, changes: DataFrame) -> DataFrame:
    changes = changes.withColumn(
        "categoryid", _parse_numeric_change("categoryid", _UNPARSEABLE_SENTINEL)
    )
    joined = join_as_of(events, changes, "itemid", "event_ts_ms")
    return derive(joined, categoryid=f"nullif(categoryid, {_UNPARSEABLE_SENTINEL})")


def with_item_category(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Add the item's ``categoryid`` as of each event's millisecond timestamp, or null if it had none."""
    return _join_properties_as_of(
        events, pivot_property_changes(properties, ["categoryid"])
    )


def with_item_state(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Add the item's ``categoryid``, ``is_available`` and ``price`` as of each event's timestamp."""
    changes = pivot_property_changes(properties, ["categoryid", "available", "price"])
    changes = changes.withColumn(
        "available", _parse_numeric_change("available", unreadable=0)
    )
    return _join_properties_as_of(
        events, changes.withColumnRenamed("available", "is_available")
    )


def property_pareto(raw: DataFrame, cutoffs: Sequence[int] = (80, 95)) -> DataFrame:
    """Rank properties by raw record count and flag those within each cumulative percentage cutoff."""
    return value_counts(raw.dropna(subset=["property"]), "property").selectExpr(
        "property",
        "records",
        "rank AS property_rank",
        "cumulative_pct",
        *[f"cumulative_pct <= {cutoff} AS within_{cutoff}" for cutoff in cutoffs],
    )


def catalogue_profile(items: DataFrame, top_n: int = 15) -> DataFrame:
    """Return item and in-stock counts per category, ranked by item count, with catalogue-wide totals."""
    available_count = F.expr("count_if(is_available = 1)")
    counts = checkpoint(
        summarise(
            items,
            ["categoryid"],
            item_count="count(*)",
            available_items=available_count,
        )
    )
    totals = summarise(
        counts,
        total_items=total("item_count"),
        uncategorised_items=total("if(categoryid IS NULL, item_count, 0)"),
        total_available=total("available_items"),
    )
    ranked = with_rank(
        counts.dropna(subset=["categoryid"]), ["-item_count", "categoryid"]
    )
    return join_group_summary(
        ranked.selectExpr(
            *counts.columns, "rank AS size_rank", f"rank <= {top_n} AS is_top"
        ),
        totals,
    )


def item_popularity(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Return the view count, latest price and price tertile of every catalogue item."""
    prices = checkpoint(
        pivot_latest_properties(properties, ["price"]).withColumn(
            "price", parse_decimal(F.col("price"))
        )
    )
    tertiles = summarise(
        cumulative_counts(prices, "price"),
        low=quantile(Fraction(1, 3)),
        medium=quantile(Fraction(2, 3)),
    )
    views = summarise(
        events.filter("event_type = 'view'"), ["itemid"], views="count(*)"
    )
    return join_group_summary(
        prices.join(views, "itemid", "left"), tertiles
    ).selectExpr(
        "itemid",
        "coalesce(views, 0) AS views",
        "price",
        """CASE WHEN price <= low THEN 'low' WHEN price <= medium THEN 'medium'
                WHEN price > medium THEN 'high' END AS price_bucket""",
    )
