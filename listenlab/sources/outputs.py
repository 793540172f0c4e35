"""Versioned outputs with atomic commits, so readers never see a partial write.

Each write goes to a new subdirectory of its output and is committed by a marker file::

    <workspace>/<output>/version=<number>-<attempt>/_COMPLETE

Readers use the latest committed version. A rerun therefore replaces an output atomically, a failed
run leaves it unchanged, and a job can read the output it is about to replace. Nothing is deleted.

The marker stores the version's metadata (``notes``) as JSON, such as the state of its inputs.
"""

import json
import logging
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from listenlab.functions.literals import quoted
from listenlab.sources import filesystem
from listenlab.sources.csv_files import read_csv, write_csv

logger = logging.getLogger(__name__)

VERSION = "version"
_COMMIT_MARKER = "_COMPLETE"
# Metadata key of an append-only version. Its value is the number of the last full snapshot.
_APPENDS_TO = "adds_to"


@dataclass(frozen=True)
class VersionedOutput:
    """A directory with all versions of a table or model. Supports one writer at a time."""

    spark: SparkSession
    path: str

    def versions(self) -> dict[int, str]:
        """Map committed version numbers, ascending, to the directory of their latest attempt."""
        names = filesystem.list_names(
            self.spark, self.path, f"{VERSION}=*/{_COMMIT_MARKER}"
        )
        return {
            int(name.removeprefix(f"{VERSION}=").split("-")[0]): f"{self.path}/{name}"
            for name in names
        }

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def latest_version(self) -> tuple[int, str]:
        """Return the number and directory of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return max(versions.items())

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        return self.latest_version()[1]

    def notes(self, version_number: int | None = None) -> dict[str, Any]:
        """Return the metadata of a version (default: latest), or ``{}`` if it does not exist."""
        versions = self.versions()
        version_dir = versions.get(
            max(versions, default=0) if version_number is None else version_number
        )
        notes_json = version_dir and filesystem.read_text(
            self.spark, f"{version_dir}/{_COMMIT_MARKER}"
        )
        return json.loads(notes_json or "{}")

    def add_notes(self, **notes: Any) -> None:
        """Publish a metadata-only version."""
        with self.new_version(**notes):
            pass

    def parts(self) -> list[str]:
        """Return the directories of the latest full snapshot and any subsequent appends."""
        base_version = self.notes().get(_APPENDS_TO)
        if base_version is None:
            return [self.latest()]
        return [
            version_dir
            for number, version_dir in self.versions().items()
            if number >= base_version
        ]

    @contextmanager
    def new_version(
        self, version_number: int | None = None, **notes: Any
    ) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        if version_number is None:
            version_number = max(self.versions(), default=-1) + 1
        version_dir = f"{self.path}/{VERSION}={version_number:010d}-{time.time_ns()}"
        yield version_dir
        filesystem.write_text(
            self.spark, f"{version_dir}/{_COMMIT_MARKER}", json.dumps(notes)
        )
        logger.info("published %s", version_dir)


@dataclass(frozen=True)
class Workspace:
    """The root directory under which a job publishes its named outputs."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Open the workspace at ``root``, defaulting to a new one in the shared directory."""
        root = (
            root
            or f"{filesystem.get_application_folder(spark)}/runs/{uuid.uuid4().hex}"
        )
        return cls(spark, root.rstrip("/"))

    def output(self, name: str) -> VersionedOutput:
        """The output of this name, whether or not anything has been published to it."""
        return VersionedOutput(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a Parquet output."""
        return self.spark.read.parquet(*self.output(name).parts())

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace an output with ``df`` as Parquet and return the data read back from storage."""
        with self.output(name).new_version() as version_dir:
            df.write.partitionBy(*partition_by).parquet(version_dir)
        published_df = self.spark.read.schema(df.schema).parquet(version_dir)
        return published_df.select(*map(quoted, df.columns))

    def append(self, name: str, df: DataFrame) -> None:
        """Atomically append to a published Parquet output without rewriting existing data."""
        output = self.output(name)
        base_version = output.notes().get(_APPENDS_TO, output.latest_version()[0])
        with output.new_version(**{_APPENDS_TO: base_version}) as version_dir:
            df.write.parquet(version_dir)

    def publish_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Replace an output with ``df`` as CSV and return the data read back from storage."""
        with self.output(name).new_version(**notes) as version_dir:
            write_csv(df, version_dir, partition_by)
        return read_csv(self.spark, version_dir, df.schema).select(
            *map(quoted, df.columns)
        )

    def report(self, name: str, df: DataFrame) -> int:
        """Publish rows that need review as an output, then log and return the row count."""
        observation = Observation()
        self.publish(name, df.observe(observation, count("*").alias("rows")))
        row_count = observation.get["rows"]
        level = logging.WARNING if row_count else logging.INFO
        logger.log(
            level,
            "%s: %d rows set aside in %s",
            name,
            row_count,
            self.output(name).path,
        )
        return row_count
