"""Versioned storage for named outputs under one root folder.

Replacing an output writes a new folder ``<root>/<name>/v<number>`` and commits it with a marker file.
Readers use the latest committed version, so a failed run leaves the previous version current and
files are never removed from under an active reader. Cleanup of old versions is left to the
storage retention policy. Each output is expected to have one writer at a time.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwise.concurrency import run_concurrently
from cartwise.sources.files import Folder
from cartwise.sources.scratch import new_scratch_folder

logger = logging.getLogger(__name__)

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timeZone": "UTC",
    },
    "json": {"ignoreNullFields": False, "timeZone": "UTC"},
}
# CSV stores null as an empty field and an empty string as "". Spark's reader only distinguishes
# the two if nullValue is non-empty.
_READ_OPTIONS = {**FORMAT_OPTIONS, "csv": {**FORMAT_OPTIONS["csv"], "nullValue": "\0"}}

_COMPLETE = "_COMPLETE"
_LOGGED_REPORT_ROWS = 25


def require_format(file_format: str) -> str:
    """Return the file format, or raise ``ValueError`` if it is unsupported."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"Unsupported format {file_format!r}; use {', '.join(FORMAT_OPTIONS)}"
        )
    return file_format


class TableStore:
    """Versioned store for a job's tables, exports, reports and models. Defaults to a scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_folder(spark))

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet", note: str = ""
    ) -> DataFrame:
        """Write ``df`` as the current version of a table, and return it read back from storage."""
        options = FORMAT_OPTIONS[require_format(file_format)]
        with self.publishing(name, note) as location:
            df.write.options(**options).save(location, file_format)
        return self.spark.read.load(
            location, file_format, df.schema, **_READ_OPTIONS[file_format]
        )

    def export(self, name: str, df: DataFrame, file_format: str) -> DataFrame:
        """Publish a new version of a table under ``exports/`` for downstream tools."""
        return self.replace(f"exports/{name}_{file_format}", df, file_format)

    def report(self, **summaries: DataFrame) -> None:
        """Write each summary as JSON under ``reports/<keyword>`` and log its first rows."""
        run_concurrently(
            self.spark, *[partial(self._report, *entry) for entry in summaries.items()]
        )

    @contextmanager
    def publishing(self, name: str, note: str = "") -> Iterator[str]:
        """Yield the path for a new version, and commit it with ``note`` if the block succeeds."""
        versions = self._versions(name)
        version_dir = f"{name}/v{versions[-1] + 1 if versions else 1}"
        yield self.folder.path(version_dir)
        self.folder.write_marker(f"{version_dir}/{_COMPLETE}", note)
        logger.info("Stored %s", self.folder.path(version_dir))

    def read(
        self, name: str, file_format: str = "parquet", schema: StructType | None = None
    ) -> DataFrame:
        """Read the current version of a table."""
        reader = self.spark.read.options(**_READ_OPTIONS[require_format(file_format)])
        return reader.load(self.location(name), file_format, schema)

    def has(self, name: str) -> bool:
        """Return whether a committed version exists."""
        return self._current(name) is not None

    def location(self, name: str) -> str:
        """Return the path of the current version."""
        version_dir = self._current(name)
        if version_dir is None:
            raise FileNotFoundError(f"{self.folder.location} holds no complete {name}")
        return self.folder.path(version_dir)

    def note(self, name: str) -> str | None:
        """Return the note stored with the current version, or None if there is no committed version."""
        version_dir = self._current(name)
        return (
            None
            if version_dir is None
            else self.folder.read_marker(f"{version_dir}/{_COMPLETE}")
        )

    def _report(self, name: str, summary_df: DataFrame) -> None:
        report_df = self.replace(f"reports/{name}", summary_df, "json")
        if logger.isEnabledFor(logging.INFO):
            for row in report_df.take(_LOGGED_REPORT_ROWS):
                logger.info("%s: %s", name, row.asDict())

    def _versions(self, name: str) -> list[int]:
        children = self.folder.children(name)
        return sorted(
            int(child[1:]) for child in children if re.fullmatch(r"v\d+", child)
        )

    def _current(self, name: str) -> str | None:
        versions_desc = (
            f"{name}/v{version}" for version in reversed(self._versions(name))
        )
        return next(
            (v for v in versions_desc if self.folder.exists(f"{v}/{_COMPLETE}")), None
        )
