"""Schemas of the input tables. Dates are encoded as ``yyyyMMdd`` integers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

KEY = "msno"
LABEL = "is_churn"


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    ``aliases`` maps a column to an alternative name that source files may use. ``unique_key`` requires at most
    one row per subscriber.
    """

    name: str
    types: Mapping[str, str]
    unique_key: bool = False
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())


TRAINING_COHORT = Table(
    "training_cohort", {KEY: "string", LABEL: "bigint"}, unique_key=True
)

# The scoring cohort's label is a placeholder and is never used for training.
SCORING_COHORT = Table(
    "scoring_cohort", {KEY: "string", LABEL: "bigint"}, unique_key=True
)

MEMBERS = Table(
    "members",
    {
        KEY: "string",
        "bd": "bigint",
        "gender": "string",
        "registered_via": "bigint",
        "registration_init_time": "bigint",
    },
    unique_key=True,
)

PAYMENTS = Table(
    "payments",
    {
        KEY: "string",
        "payment_method_id": "bigint",
        "payment_plan_days": "bigint",
        "plan_list_price": "bigint",
        "actual_amount_paid": "bigint",
        "is_auto_renew": "bigint",
        "transaction_date": "bigint",
        "membership_expire_date": "bigint",
        "is_cancel": "bigint",
    },
)

USAGE_MEASURES = {
    "num_25": "bigint",
    "num_50": "bigint",
    "num_985": "bigint",
    "num_unq": "bigint",
    "total_secs": "double",
}

USER_LOGS = Table(
    "user_logs",
    {KEY: "string", "log_date": "bigint", **USAGE_MEASURES},
    aliases={"log_date": "date"},
)

LATE_LOGS = Table(
    "late_logs",
    {"record_id": "bigint", "received_at": "timestamp_ntz", **USER_LOGS.types},
)

# Raw CSV deliveries awaiting ingestion, one row per line. Line 1 of each file is its header.
LINE_TYPES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
PAYMENT_CSV = Table("payment_csv", LINE_TYPES)
MEMBER_CSV = Table("member_csv", LINE_TYPES)
