"""Per-subscriber tables that are updated incrementally, without reprocessing history.

Each merge commits the changed rows, its receipts (processed file names or record IDs) and its rejected lines as
one version of a ``KeyedTable``. This makes merges atomic and idempotent.
"""

from contextlib import ExitStack
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from churnloom.features.activity import PAYMENT_ACTIVITY, USAGE_ACTIVITY
from churnloom.features.late_records import RECEIPT_TYPES, new_records
from churnloom.features.payments import PAYMENT_ORDER_COLUMNS
from churnloom.features.tables import SCORE_MINIMAL, History, with_narrow_features
from churnloom.functions.dates import AS_OF
from churnloom.operators.joins import left_join_all, anti_join
from churnloom.schemas import KEY, MEMBERS, USAGE_MEASURES, Table
from churnloom.session import run_concurrently
from churnloom.sources.deliveries import MEMBER_FEED, PAYMENT_FEED, QUARANTINE, Feed
from churnloom.sources.keyed_table import KeyedTable
from churnloom.sources.lines import LINE_KEY_COLUMNS
from churnloom.storage.workspace import cached

_MERGED_RECORDS = Table("merged_records", RECEIPT_TYPES)

# Source file and line of a stored profile. Null for the initial load, so any incoming update takes precedence.
_SOURCE_POSITION_TYPES = {"file_name": "string", "line_no": "bigint"}


class _IncrementalMerge(ExitStack):
    """Context manager for one merge. Skips already processed input and commits receipts for the new input."""

    def __init__(self, table: KeyedTable):
        super().__init__()
        if not table.exists():
            raise FileNotFoundError(f"There is no table to merge into at {table.path}")
        self.table = table
        self.offered: list[DataFrame] = []
        self.rejected: list[DataFrame] = []
        self.receipts: dict[str, DataFrame] = {}

    def new_lines(self, feed: Feed, lines: DataFrame) -> DataFrame:
        """Return the valid records from files that have not been merged yet."""
        merged_files = Table(f"merged_{feed.lines.name}", {"file_name": "string"})
        parsed = self._keep(
            feed.parse(anti_join(lines, self.table.attached(merged_files), "file_name"))
        )
        self.receipts[merged_files.name] = parsed.select("file_name").distinct()
        self.rejected.append(feed.rejected(parsed))
        return feed.accepted(parsed)

    def new_records(self, late_logs: DataFrame) -> DataFrame:
        """Return the deduplicated usage records that have not been merged yet."""
        records = self._keep(
            new_records(late_logs, self.table.attached(_MERGED_RECORDS))
        )
        self.receipts[_MERGED_RECORDS.name] = records.select(*RECEIPT_TYPES)
        return records

    def commit(self, updates: DataFrame) -> None:
        if not any(
            run_concurrently(self.table.spark, [df.count for df in self.offered])
        ):
            return
        quarantine = (
            {QUARANTINE.name: reduce(DataFrame.union, self.rejected)}
            if self.rejected
            else {}
        )
        self.table.upsert(updates, {**self.receipts, **quarantine})

    def _keep(self, df: DataFrame) -> DataFrame:
        self.offered.append(self.enter_context(cached(df)))
        return df


class _Store:
    LAYOUT: Table

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.LAYOUT)

    def exists(self) -> bool:
        return self.table.exists()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all merged files."""
        return self.table.attached(QUARANTINE)

    def _create(self, df: DataFrame) -> None:
        if self.exists():
            raise FileExistsError(f"There is a table at {self.table.path} already")
        self.table.upsert(df)

    def _with_stored(self, changes: DataFrame) -> DataFrame:
        """Union the changes with the existing rows for the same subscribers, ready for re-aggregation."""
        return self.table.rows_for(changes).unionByName(
            changes, allowMissingColumns=True
        )


class MemberStore(_Store):
    """Subscriber profiles, where the latest delivered record overwrites the entire row."""

    LAYOUT = Table(
        "members", {**MEMBERS.types, **_SOURCE_POSITION_TYPES, "is_original": "boolean"}
    )

    def create(self, members: DataFrame) -> None:
        self._create(
            members.withColumns({**_null_source_position(), "is_original": lit(True)})
        )

    def merge(self, lines: DataFrame) -> None:
        with _IncrementalMerge(self.table) as merge:
            candidates = self._with_stored(merge.new_lines(MEMBER_FEED, lines))
            latest_record = F.max(
                struct(*LINE_KEY_COLUMNS, *MEMBERS.columns[1:])
            ).alias("last")
            latest_profiles = candidates.groupBy(KEY).agg(
                latest_record, F.max("is_original").alias("is_original")
            )
            merge.commit(latest_profiles.select(KEY, "last.*", "is_original"))

    def read(self) -> DataFrame:
        """Return the profiles with a ``merge_action`` of kept, updated or inserted, relative to the initial load."""
        action = (
            when(col("file_name").isNull(), "kept")
            .when(col("is_original"), "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(*MEMBERS.columns, action.alias("merge_action"))


class PaymentSummaryStore(_Store):
    """Per-subscriber payment aggregates. ``new_rows`` counts the rows merged since the initial load."""

    LAYOUT = Table(
        "payment_summary",
        {
            KEY: "string",
            **dict.fromkeys(
                (
                    PAYMENT_ACTIVITY.packed_date,
                    PAYMENT_ACTIVITY.count,
                    *PAYMENT_ACTIVITY.measures,
                    "new_rows",
                ),
                "bigint",
            ),
        },
    )

    def create(self, payments: DataFrame) -> None:
        self._create(
            PAYMENT_ACTIVITY.summarize(payments).withColumn("new_rows", lit(0))
        )

    def merge(self, lines: DataFrame) -> None:
        with _IncrementalMerge(self.table) as merge:
            changes = PAYMENT_ACTIVITY.summarize(
                merge.new_lines(PAYMENT_FEED, lines), count("*").alias("new_rows")
            )
            merge.commit(
                PAYMENT_ACTIVITY.combine(
                    self._with_stored(changes), F.sum("new_rows").alias("new_rows")
                )
            )

    def read(self) -> DataFrame:
        return self.table.read().select(*PAYMENT_ACTIVITY.summary_columns(), "new_rows")


class UsageSummaryStore(_Store):
    """Per-subscriber usage aggregates. ``late_records`` counts the late-arriving records merged so far."""

    LAYOUT = Table(
        "usage_summary",
        {
            KEY: "string",
            USAGE_ACTIVITY.packed_date: "bigint",
            USAGE_ACTIVITY.count: "bigint",
            **USAGE_MEASURES,
            "late_records": "bigint",
        },
    )

    def create(self, logs: DataFrame) -> None:
        self._create(USAGE_ACTIVITY.summarize(logs).withColumn("late_records", lit(0)))

    def merge(self, late_logs: DataFrame) -> None:
        with _IncrementalMerge(self.table) as merge:
            changes = USAGE_ACTIVITY.summarize(
                merge.new_records(late_logs), count("*").alias("late_records")
            )
            merge.commit(
                USAGE_ACTIVITY.combine(
                    self._with_stored(changes),
                    F.sum("late_records").alias("late_records"),
                )
            )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *USAGE_ACTIVITY.summary_columns(), "late_records"
        )


class ScoringFeatureStore(_Store):
    """Narrow scoring table for a single cohort.

    Also stores the packed payment date, the uncapped log count and the profile's source position, so rows can
    be updated from incoming data alone.
    """

    LAYOUT = Table(
        "scoring_features",
        {
            KEY: "string",
            **dict.fromkeys(
                (*SCORE_MINIMAL.columns[1:], "transaction_date", USAGE_ACTIVITY.count),
                "bigint",
            ),
            "total_secs": "double",
            **_SOURCE_POSITION_TYPES,
            "as_of": "date",
            "refreshed": "boolean",
        },
    )

    def create(self, history: History, cohort: DataFrame, as_of: date = AS_OF) -> None:
        joined = left_join_all(cohort.select(KEY), KEY, *history.blocks())
        metadata_cols = {
            **_null_source_position(),
            "as_of": lit(as_of),
            "refreshed": lit(False),
        }
        self._create(with_narrow_features(joined.withColumns(metadata_cols)))

    def merge(
        self, member_lines: DataFrame, payment_lines: DataFrame, late_logs: DataFrame
    ) -> None:
        with _IncrementalMerge(self.table) as merge:
            profiles, payments, usage = run_concurrently(
                self.table.spark,
                [
                    lambda: merge.new_lines(MEMBER_FEED, member_lines).select(
                        KEY, *LINE_KEY_COLUMNS, "bd"
                    ),
                    lambda: merge.new_lines(PAYMENT_FEED, payment_lines).select(
                        KEY, *PAYMENT_ORDER_COLUMNS
                    ),
                    lambda: USAGE_ACTIVITY.summarize(merge.new_records(late_logs)),
                ],
            )
            changes = profiles.unionByName(payments, True).unionByName(usage, True)
            combined = (
                self._with_stored(changes)
                .groupBy(KEY)
                .agg(
                    F.max(struct(*LINE_KEY_COLUMNS, "bd")).alias("profile"),
                    F.max(struct(*PAYMENT_ORDER_COLUMNS)).alias("payment"),
                    *(
                        F.sum(name).alias(name)
                        for name in (USAGE_ACTIVITY.count, "num_unq", "total_secs")
                    ),
                    F.max("as_of").alias("as_of"),
                )
            )
            cohort_updates = combined.dropna(subset="as_of").select(
                "*", "profile.*", "payment.*"
            )
            merge.commit(
                with_narrow_features(cohort_updates).withColumn("refreshed", lit(True))
            )

    def read(self) -> DataFrame:
        """Return the features with a ``refreshed`` flag for rows updated by a merge."""
        return self.table.read().select(*SCORE_MINIMAL.columns, "refreshed")


def _null_source_position() -> dict[str, Column]:
    return dict.fromkeys(LINE_KEY_COLUMNS, lit(None))
