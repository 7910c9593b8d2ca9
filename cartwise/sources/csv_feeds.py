"""Load CSV feeds into typed tables and quarantine invalid lines.

Fields are comma-separated, optionally double-quoted with inner quotes doubled, never trimmed, and
mapped to columns by position. An empty field is null. Spark's CSV reader silently repairs stray
quotes and drops whitespace-only lines, so the files are read as text and split with a regex instead.
This ensures that every line is either loaded as written or rejected with a reason.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import total
from cartwise.functions.numbers import parse_integer
from cartwise.operators.groups import broadcast_if_small, derive, summarise
from cartwise.sources.scratch import staging_folder
from cartwise.sources.store import TableStore

# Matches a quoted or unquoted field and its trailing comma, anchored at the end of the previous match.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


@dataclass(frozen=True)
class Field:
    """A column definition in a feed's schema."""

    name: str
    integer: bool = True
    required: bool = True


@dataclass(frozen=True)
class Feed:
    """The schema of a CSV feed. If ``key`` is set, only the first valid line per key is loaded."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        """The field names in file order."""
        return [field.name for field in self.fields]

    @property
    def table(self) -> str:
        """The name of the target table."""
        return f"{self.name}_raw"


EVENTS = Feed(
    "events",
    (
        Field("event_ts_ms"),
        Field("visitorid"),
        Field("event", integer=False),
        Field("itemid", required=False),
        Field("transactionid", required=False),
    ),
)
ITEM_PROPERTIES = Feed(
    "item_properties",
    (
        Field("event_ts_ms"),
        Field("itemid"),
        Field("property", integer=False),
        Field("value", integer=False, required=False),
    ),
)
CATEGORY_TREE = Feed(
    "category_tree",
    (Field("categoryid"), Field("parentid", required=False)),
    key="categoryid",
)
FEEDS = (EVENTS, ITEM_PROPERTIES, CATEGORY_TREE)

FeedPaths = Mapping[str, Sequence[str]]
"""Input paths keyed by feed name. A path may be a directory of part files, each with a header."""


@dataclass(frozen=True)
class FeedLoadResult:
    """The persisted result of loading one feed."""

    feed: Feed
    files: int
    loaded: DataFrame
    rejected: DataFrame

    def summary(self) -> DataFrame:
        """Return one row with counts of files, loaded lines, rejected lines and null fields loaded."""
        null_count_sql = " + ".join(
            f"int({column} IS NULL)" for column in self.feed.columns
        )
        lines_df = self.loaded.selectExpr(
            "true AS kept", f"{null_count_sql} AS nulls"
        ).union(self.rejected.selectExpr("false", "0"))
        return summarise(
            lines_df,
            feed=F.lit(self.feed.name),
            files=F.lit(self.files).cast("bigint"),
            loaded="count_if(kept)",
            rejected=F.count_if(~F.col("kept")),
            null_fields=total("nulls"),
        )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read one row per ``line``, with a unique ``line_id`` ordering it within its ``file`` and ``split``."""
    if not paths:
        return spark.range(0).selectExpr(
            "'' AS file", "id AS split", "id AS line_id", "'' AS line"
        )
    try:
        text_df = spark.read.text(list(paths), recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(
            f"Missing input file: {error.getMessageParameters()['path']}"
        ) from error
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_id",
        "value AS line",
    )


def _unquote_sql(token: str) -> str:
    inner = f"substring({token}, 2, length({token}) - 2)"
    return f"""if(startswith({token}, '"'), replace({inner}, '""', '"'), {token})"""


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines into the feed's typed columns and add a ``reject_reason`` that is null for valid lines."""
    line = F.col("line")
    has_quotes = line.contains('"')
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    tokens_df = lines_df.withColumn(
        "tokens", F.when(has_quotes, quoted_fields).otherwise(F.split(line, ","))
    )

    text_columns, typed_columns = {}, {}
    reject_reasons = [
        F.when(
            has_quotes & (F.array_join("tokens", ",") != line),
            "stray or unclosed quote",
        ),
        F.when(F.size("tokens") != len(feed.fields), "wrong number of fields"),
    ]
    for index, field in enumerate(feed.fields):
        text_columns[f"{field.name}_text"] = _unquote_sql(f"get(tokens, {index})")
        text = F.col(f"{field.name}_text")
        typed_columns[field.name] = F.when(
            text != "", parse_integer(text) if field.integer else text
        )
        if field.integer:
            reject_reasons.append(
                F.when(
                    (text != "") & F.isnull(field.name), f"{field.name} is no integer"
                )
            )
        if field.required:
            reject_reasons.append(F.when(text == "", f"{field.name} is missing"))
    typed_df = derive(tokens_df, **text_columns).withColumns(typed_columns)
    return typed_df.select(
        *lines_df.columns,
        *feed.columns,
        F.coalesce(*reject_reasons).alias("reject_reason"),
    )


def _drop_headers(parsed_df: DataFrame) -> DataFrame:
    headers_df = summarise(
        parsed_df.filter("split = 0"), ["file"], line_id="min(line_id)"
    ).drop("file")
    return parsed_df.join(broadcast_if_small(headers_df), "line_id", "left_anti")


def _reject_duplicate_keys(parsed_df: DataFrame, key: str) -> DataFrame:
    position = F.struct(F.split("file", "/").alias("file"), "split", "line_id")
    first_positions_df = summarise(
        parsed_df.filter("reject_reason IS NULL"), [key], _first=F.min(position)
    )
    duplicate_reason = F.when(position != F.col("_first"), f"{key} is repeated")
    joined_df = parsed_df.join(first_positions_df, key, "left")
    return joined_df.withColumn(
        "reject_reason", F.coalesce("reject_reason", duplicate_reason)
    ).drop("_first")


def load_feed(store: TableStore, feed: Feed, paths: Sequence[str]) -> FeedLoadResult:
    """Overwrite ``<feed>_raw`` with the valid lines and ``<feed>_rejected`` with the invalid ones.

    The first line of every file is its header, and empty lines are skipped. The text is parsed once
    into a staging table, which also keeps each line's position stable. A missing file fails the load
    before any table is overwritten.
    """
    parsed_df = parse_lines(read_lines(store.spark, paths), feed)
    retained_line = (
        F.expr("if(reject_reason IS NULL, NULL, line)")
        if feed.key is None
        else F.col("line")
    )
    with staging_folder(store.spark) as staging:
        parsed_df.withColumn("line", retained_line).write.parquet(
            staging.path("parsed")
        )
        staged_df = store.spark.read.schema(parsed_df.schema).parquet(
            staging.path("parsed")
        )
        lines_df = _drop_headers(staged_df).filter("line IS DISTINCT FROM ''")
        if feed.key is not None:
            lines_df = _reject_duplicate_keys(lines_df, feed.key)
        load_ts = F.current_timestamp().alias("load_timestamp")
        invalid_df = lines_df.filter("reject_reason IS NOT NULL").select(
            "file", "line", "reject_reason", load_ts
        )
        valid_df = lines_df.filter("reject_reason IS NULL").select(
            *feed.columns, load_ts
        )
        rejected_df = store.replace(f"{feed.name}_rejected", invalid_df)
        return FeedLoadResult(
            feed, len(paths), store.replace(feed.table, valid_df), rejected_df
        )
