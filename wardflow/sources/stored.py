"""Versioned tables with atomic overwrites and appends.

Spark's overwrite mode deletes the old files before it writes the new ones. Here each write is
staged in its own folder, then committed by a numbered manifest under ``_versions`` that lists the
table's folders. A failed write is never committed, so readers still see the previous version. Old
folders are left to the storage retention policy. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.functions.values import period_number
from wardflow.sources.files import Location
from wardflow.sources.formats import flatten_for_csv, create_strict_reader, write_table

PARTITION_COLUMN = "stored_part"


def month_partition(time_column: str) -> Column:
    """Return a timestamp's 30-day partition. Partition numbers wrap around after 21 years."""
    month = F.pmod(period_number(time_column, timedelta(days=30)), F.lit(256))
    return F.coalesce(month.cast("string"), F.lit("undated"))


def get_folder_partition(folder: str) -> str:
    """Return a folder's partition value, or an empty string if it is unpartitioned."""
    return folder.partition(f"/{PARTITION_COLUMN}=")[2]


@dataclass(frozen=True)
class TableVersion:
    """A manifest of a table's folders and their row counts. Version 0 means not yet written."""

    number: int = 0
    file_format: str | None = None
    schema: dict[str, Any] | None = None
    folders: dict[str, int] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)
    parent: int = 0


class StoredTable:
    """A versioned table, pinned to the latest version at the time it was opened or written.

    ``file_format`` applies only to new tables; existing tables keep their format. Setting
    ``version`` to an earlier version makes it the base for the next write.
    """

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ):
        if not location:
            raise ValueError("a stored table needs a location")
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._newest = self._newest_number()
        self.version = self.version_at(self._newest)
        self.file_format = self.version.file_format or file_format

    @property
    def folders(self) -> dict[str, int]:
        return self.version.folders

    @property
    def note(self) -> dict[str, Any]:
        return self.version.note

    def exists(self) -> bool:
        return self.version.number > 0

    def paths(self, folders: Iterable[str] | None = None) -> list[str]:
        """Return the table's data paths, for readers that do not use this library."""
        names = self.folders if folders is None else folders
        return [f"{self.location}/{name}" for name in names]

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the table or a subset of its folders. The result stays valid after later writes."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.location}")
        schema = StructType.fromJson(self.version.schema)
        df = (
            create_strict_reader(self.spark, self.file_format)
            .schema(schema)
            .load(self.paths(folders))
        )
        return df if df.columns == schema.names else df.to(schema)

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **note: Any
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        folder, row_count = self.stage(df, partition_by)
        self.publish({folder: row_count}, df, **note)
        return row_count

    def append(self, df: DataFrame, **note: Any) -> int:
        """Append ``df`` to the table and return the number of rows written."""
        folder, row_count = self.stage(df)
        self.publish({**self.folders, folder: row_count}, df, **note)
        return row_count

    def stage(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        under: str = "",
        rows_per_file: int | None = None,
    ) -> tuple[str, int]:
        """Write ``df`` to a new, uncommitted folder and return the folder name and row count."""
        folder = f"{under}v{self._newest + 1:08d}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("written"))
        path = f"{self.location}/{folder}"
        write_table(df, path, self.file_format, partition_by, rows_per_file)
        return folder, observation.get["written"]

    def stage_parts(
        self, df: DataFrame, rows_per_file: int | None = None
    ) -> dict[str, int]:
        """Like :meth:`stage`, but partitioned by the low-cardinality ``PARTITION_COLUMN``."""
        # The sketch tracks far more values than there are partitions, so its counts are exact.
        observation = Observation()
        row_counts = F.call_function(
            "approx_top_k", F.col(PARTITION_COLUMN), F.lit(1000), F.lit(10_000)
        )
        df = df.observe(observation, F.to_json(row_counts).alias("sizes"))
        folder, _ = self.stage(df, [PARTITION_COLUMN], rows_per_file=rows_per_file)
        partitions = json.loads(observation.get["sizes"])
        return dict(
            sorted(
                (f"{folder}/{PARTITION_COLUMN}={p['item']}", p["count"])
                for p in partitions
            )
        )

    def publish(
        self, folders: Mapping[str, int], schema_df: DataFrame, **note: Any
    ) -> None:
        """Commit staged folders as the next version, using the schema of ``schema_df``.

        ``note`` updates the version metadata in the same commit, so a job can record its progress.
        """
        version = TableVersion(
            number=self._newest + 1,
            file_format=self.file_format,
            schema=self._stored_schema(schema_df).jsonValue(),
            folders={
                name: row_count for name, row_count in folders.items() if row_count
            },
            note={**self.note, **note},
            parent=self.version.number,
        )
        self._versions(f"{version.number:08d}.json").create(json.dumps(asdict(version)))
        self.version, self._newest = version, version.number

    def version_at(self, number: int) -> TableVersion:
        if not number:
            return TableVersion()
        return TableVersion(
            **json.loads(self._versions(f"{number:08d}.json").read_text())
        )

    def notes(self, fields_ddl: str) -> DataFrame:
        """Read each version's ``number`` and the ``note`` fields declared in ``fields_ddl``."""
        manifest_paths = [f"{self.location}/_versions/*.json"] if self._newest else []
        return self.spark.read.schema(f"number long, note struct<{fields_ddl}>").json(
            manifest_paths
        )

    def _stored_schema(self, df: DataFrame) -> StructType:
        return (
            flatten_for_csv(df) if self.file_format == "csv" else df
        ).schema.toNullable()

    def _newest_number(self) -> int:
        if Location(self.spark, self.location).is_file():
            return 0
        manifests = [
            name for name in self._versions().names() if name.endswith(".json")
        ]
        return int(manifests[-1].removesuffix(".json")) if manifests else 0

    def _versions(self, name: str = "") -> Location:
        return Location(self.spark, f"{self.location}/_versions/{name}")


def export_csv(df: DataFrame, location: str) -> int:
    """Write ``df`` as a stored CSV table and return the row count. Skip the write if empty."""
    if df.isEmpty():
        return 0
    return StoredTable(df.sparkSession, location, "csv").replace(df)
