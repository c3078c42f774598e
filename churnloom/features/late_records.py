"""Deduplication of late-arriving usage records. Redelivered records are identical in every column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from churnloom.functions.dates import decode_date
from churnloom.schemas import USER_LOGS, Table

RECEIPT_TYPES = {"record_id": "bigint", "received_on": "date"}
LATE_RECORDS = Table(
    "late_records", {**RECEIPT_TYPES, **USER_LOGS.types, "days_late": "bigint"}
)


def new_records(late_logs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the deduplicated records not already in ``receipts``, with the ``LATE_RECORDS`` schema.

    Duplicates are dropped map-side before the shuffle. Only receipts within the batch's range of received dates
    are read, so the cost does not grow with the size of the history.
    """
    received_on = col("received_at").cast("date")
    min_date, max_date = late_logs.agg(F.min(received_on), F.max(received_on)).first()
    receipts_in_range = receipts.filter(
        col("received_on").between(lit(min_date), lit(max_date))
    )
    days_late = datediff(received_on, decode_date(col("log_date"))).cast("bigint")
    return (
        late_logs.dropDuplicates(["record_id"])
        .join(receipts_in_range.select("record_id"), "record_id", "left_anti")
        .withColumns({"received_on": received_on, "days_late": days_late})
        .select(*LATE_RECORDS.columns)
    )
