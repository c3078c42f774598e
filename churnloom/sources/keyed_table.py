"""A Parquet table with one row per key and atomic upserts."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from churnloom.operators.latest import get_max_row_per_key
from churnloom.schemas import Table
from churnloom.session import run_concurrently
from churnloom.sources.tables import conform_to_schema
from churnloom.storage import files
from churnloom.storage.workspace import create_local_dataframe

_FULL, _CHANGES = "full", "changes"
_COMMIT_MARKER = "_FINISHED"


class KeyedTable:
    """A versioned, merge-on-read table keyed by the first column of ``layout``.

    Each write adds a numbered version folder, which becomes visible once its commit marker exists. An upsert
    writes only the changed rows, and reads merge them with the latest full snapshot. After ``max_change_sets``
    upserts the table is compacted into a new snapshot to keep reads cheap. Nothing is modified in place, so an
    interrupted write leaves the table unchanged. Concurrent writers are not supported.

    A write can include attachments: additional tables, such as the list of merged files, that are committed
    atomically with its rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Table, max_change_sets: int = 16
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.key = layout.columns[0]
        self.max_change_sets = max_change_sets
        self._expirable: list[files.ManagedFolder] = []

    @classmethod
    def for_rows(cls, df: DataFrame, path: str) -> "KeyedTable":
        """Return the table at ``path``, using the schema of ``df``."""
        return cls(df.sparkSession, path, Table(path, dict(df.dtypes)))

    def exists(self) -> bool:
        return bool(self._versions_with(_COMMIT_MARKER))

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        versions = self._live_versions()
        if not versions:
            return create_local_dataframe(self.spark, [], self.layout.ddl)
        reader = self.spark.read.schema(self.layout.ddl)
        snapshot_df, *change_sets = (
            reader.parquet(f"{self.path}/{version}/rows") for version in versions
        )
        if not change_sets:
            return snapshot_df
        changes_df = self._newest_rows(change_sets)
        return snapshot_df.join(
            changes_df.select(self.key), self.key, "left_anti"
        ).unionByName(changes_df)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``keys_df``."""
        return self.read().join(
            keys_df.select(self.key).distinct(), self.key, "left_semi"
        )

    def attached(self, attachment: Table) -> DataFrame:
        """Return the rows of ``attachment`` from all committed versions."""
        versions = set(self._versions_with(_COMMIT_MARKER)) & set(
            self._versions_with(attachment.name)
        )
        if not versions:
            return create_local_dataframe(self.spark, [], attachment.ddl)
        folders = (
            f"{self.path}/{version}/{attachment.name}" for version in sorted(versions)
        )
        return self.spark.read.schema(attachment.ddl).parquet(*folders)

    def upsert(
        self, df: DataFrame, attachments: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        self._write(
            _CHANGES if self.exists() else _FULL,
            conform_to_schema(df, self.layout),
            attachments or {},
        )
        if len(self._live_versions()) > self.max_change_sets:
            self._write(_FULL, self.read(), {})

    def expire_own_versions(self) -> None:
        """Delete the versions this instance wrote before the second most recent snapshot.

        This bounds storage for long-running streams while giving readers one compaction interval to finish.
        Versions with attachments are retained.
        """
        snapshots = [
            version
            for version in self._versions_with(_COMMIT_MARKER)
            if _FULL in version
        ]
        while (
            len(snapshots) > 1
            and self._expirable
            and self._expirable[0].name < snapshots[-2]
        ):
            self._expirable.pop(0).remove()

    def _write(
        self, version_type: str, df: DataFrame, attachments: Mapping[str, DataFrame]
    ) -> None:
        version_id = (
            max(
                (
                    int(name.partition("-")[0])
                    for name in self._versions_with(_COMMIT_MARKER)
                ),
                default=0,
            )
            + 1
        )
        version = files.ManagedFolder(
            self.spark, self.path, f"{version_id:010d}-{version_type}"
        )
        outputs = {"rows": df, **attachments}
        writes = [
            partial(output_df.write.parquet, f"{version.path}/{name}")
            for name, output_df in outputs.items()
        ]
        run_concurrently(self.spark, writes)
        files.write_text(self.spark, f"{version.path}/{_COMMIT_MARKER}", "")
        if not attachments:
            self._expirable.append(version)

    def _versions_with(self, entry: str) -> list[str]:
        """Return the names of the versions that contain a file or folder named ``entry``, oldest first."""
        return [
            path.split("/")[-2]
            for path in files.glob_sizes(self.spark, self.path, f"*/{entry}")
        ]

    def _live_versions(self) -> list[str]:
        """Return the version names of the latest snapshot and its subsequent change sets."""
        versions = self._versions_with(_COMMIT_MARKER)
        return versions[
            max(
                (i for i, version in enumerate(versions) if _FULL in version), default=0
            ) :
        ]

    def _newest_rows(self, change_sets: list[DataFrame]) -> DataFrame:
        if len(change_sets) == 1:
            return change_sets[0]
        versioned_dfs = (
            changes_df.withColumn("_version", lit(i))
            for i, changes_df in enumerate(change_sets)
        )
        return get_max_row_per_key(
            reduce(DataFrame.union, versioned_dfs), self.key, ["_version"]
        ).drop("_version")
