"""A static, hash-partitioned table that uses partition pruning so small key lookups read only a few files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from churnloom.operators.joins import prefilter_by_subjects
from churnloom.operators.skew import get_shuffle_partitions

_PARTITION_COLUMN = "key_part"


@dataclass(frozen=True)
class HashedTable:
    """A Parquet table hash-partitioned and sorted by key. The fields hold all the metadata needed to open it."""

    folder: str
    ddl: str
    key: str
    parts: int

    @classmethod
    def write(cls, df: DataFrame, folder: str, key: str) -> "HashedTable":
        """Write ``df`` to a new folder, using the session's shuffle partition count as the number of partitions."""
        table = cls(
            folder, df.schema.toDDL(), key, get_shuffle_partitions(df.sparkSession)
        )
        partitioned = df.withColumn(_PARTITION_COLUMN, table._part()).repartitionById(
            table.parts, _PARTITION_COLUMN
        )
        partitioned.sortWithinPartitions(_PARTITION_COLUMN, key).write.parquet(
            folder, partitionBy=_PARTITION_COLUMN
        )
        return table

    def open(self, spark: SparkSession) -> DataFrame:
        """Open the table, listing its files once for reuse across ``candidates`` calls."""
        return spark.read.schema(f"{self.ddl}, {_PARTITION_COLUMN} int").parquet(
            self.folder
        )

    def candidates(self, table_df: DataFrame, subjects: DataFrame) -> DataFrame:
        """Return rows that may match ``subjects``, pruning partitions that none of its keys hash to.

        ``subjects`` should be materialized or cached.
        """
        partition_ids = [
            partition_id
            for (partition_id,) in subjects.select(self._part()).distinct().collect()
        ]
        (filtered,) = prefilter_by_subjects(
            [
                table_df.filter(col(_PARTITION_COLUMN).isin(partition_ids)).drop(
                    _PARTITION_COLUMN
                )
            ],
            [subjects],
            self.key,
        )
        return filtered

    def _part(self) -> Column:
        return pmod(xxhash64(self.key), self.parts).cast("int")
