"""Table definitions and schema helpers for the lake."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps internal column names to stored names that are awkward to use in code. Applied by every reader and writer.
STORED_NAMES = {"referer_present": "referer_present(YorN)"}

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    Only `columns` are exported to CSV and the warehouse. The `bookkeeping` metadata columns and the single
    `partition` column exist only in the lake; metadata columns that a writer omits are stored as null. When one
    partitioned write populates two tables, `folder` is each table's subdirectory of the shared output.
    """

    name: str
    columns: dict[str, str]
    bookkeeping: dict[str, str] = field(default_factory=dict)
    partition: dict[str, str] = field(default_factory=dict)
    folder: str | None = None

    @property
    def all_columns(self) -> dict[str, str]:
        return self.columns | self.bookkeeping | self.partition

    @property
    def partition_column(self) -> str | None:
        return next(iter(self.partition), None)


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def stored_ddl(columns: dict[str, str]) -> str:
    return ddl(
        {STORED_NAMES.get(name, name): data_type for name, data_type in columns.items()}
    )


def to_stored_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(STORED_NAMES)


def from_stored_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {stored_name: name for name, stored_name in STORED_NAMES.items()}
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order, filling missing metadata columns with nulls."""
    missing = {
        name: data_type
        for name, data_type in table.bookkeeping.items()
        if name not in df.columns
    }
    return df.select(
        *(
            F.lit(None).cast(missing[name]).alias(name) if name in missing else name
            for name in table.all_columns
        )
    )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


RAW_TEXT_COLUMNS = (
    "client_ip",
    "datetime",
    "method",
    "request",
    "status_code",
    "size",
    "referrer",
    "user_agent",
)
CLEANSED_TEXT_COLUMNS = (
    "client_ip",
    "datetime",
    "method",
    "request",
    "status_code",
    "size",
    "user_agent",
    "referer_present",
)
MESSAGE_KEY = ("msg_partition", "msg_offset")

_ROW_ID = _bigint_columns("row_id")
_METHOD_COUNTS = _bigint_columns("no_get", "no_post", "no_head")
_BY_DAY = {"log_date": "date"}
_BY_SENT_DAY = {"sent_date": "date"}
# Start of the row's hour in epoch seconds; see `Lake.in_slots`. Partitions the tables that every micro-batch reads.
_BY_SLOT = {"slot": "bigint"}

# The three layers and two aggregates. Timestamp parsing is a major cost in most jobs, so the layers store the
# parsed value in ``second``. Raw rows also record their source file or message for lineage.
RAW = Table(
    "raw_log_details",
    _ROW_ID | _string_columns(*RAW_TEXT_COLUMNS),
    bookkeeping=_string_columns("source_file")
    | _bigint_columns(*MESSAGE_KEY, "second"),
    partition=_BY_DAY,
)
CLEANSED = Table(
    "cleansed_log_details",
    _ROW_ID | _string_columns(*CLEANSED_TEXT_COLUMNS),
    bookkeeping=_bigint_columns("second"),
    partition=_BY_DAY,
    folder="cleansing/rejected=false",
)
CURATED = Table(
    "curated_log_details",
    CLEANSED.columns | {"status_code": "int"},
    bookkeeping=_string_columns("delivery")
    | _bigint_columns("delivery_row_id", "second"),
    partition=_BY_DAY,
)
PER_DEVICE = Table(
    "log_agg_per_device",
    _ROW_ID | _string_columns("day_hour", "client_ip") | _METHOD_COUNTS,
    bookkeeping=_string_columns("inserted_by", "updated_by"),
    partition=_BY_SLOT,
)
ACROSS_DEVICE = Table(
    "log_agg_across_device",
    _ROW_ID
    | _string_columns("day_hour")
    | _bigint_columns("no_of_clients")
    | _METHOD_COUNTS,
)
LAYERS = (RAW, CLEANSED, CURATED)
AGGREGATES = (PER_DEVICE, ACROSS_DEVICE)
MAIN_TABLES = (*LAYERS, *AGGREGATES)

# Ingestion state: processed requests (partitioned by log time), messages (partitioned by send time) and files.
SEEN_REQUESTS = Table("seen_requests", {"fingerprint": "binary"}, partition=_BY_SLOT)
SEEN_MESSAGES = Table(
    "seen_messages", _bigint_columns(*MESSAGE_KEY), partition=_BY_SLOT
)
FILE_LEDGER = Table(
    "file_ledger",
    _string_columns("source_file")
    | _bigint_columns(
        "lines", "raw_rows", "rejected_rows", "new_rows", "duplicate_rows"
    ),
    bookkeeping=_bigint_columns("load_no"),
)

# Validation outputs: rejected rows, quarantined lines and accepted lines.
RAW_REJECTS = Table(
    "raw_log_rejects",
    RAW.columns | _string_columns("reason"),
    folder=f"cleansing/rejected=true/log_date={NULL_PARTITION}",
)
DELIVERY_REJECTS = Table(
    "delivery_rejects", CLEANSED.columns | _string_columns("reason", "delivery")
)
_VALIDATED_LINE_COLUMNS = _bigint_columns("line_id") | _string_columns(
    "source_file", "line", "reason"
)
QUARANTINED_LINES = Table(
    "quarantined_lines", _VALIDATED_LINE_COLUMNS, folder="validation/rejected=true"
)
ACCEPTED_LINES = Table(
    "accepted_lines", _VALIDATED_LINE_COLUMNS, folder="validation/rejected=false"
)

# Tables whose row ids come from the lake's shared sequence.
ROW_ID_TABLES = (*LAYERS, PER_DEVICE, RAW_REJECTS)

# Other tables maintained by the streaming jobs.
LANDED_MESSAGES = Table(
    "landed_messages",
    _bigint_columns(*MESSAGE_KEY)
    | {"sent_at": "timestamp"}
    | _string_columns("payload"),
    partition=_string_columns("sent_hour"),
)
UNTIMELY_MESSAGES = Table(
    "untimely_messages",
    LANDED_MESSAGES.columns
    | {"event_ts": "timestamp"}
    | _bigint_columns("delay_ms")
    | _string_columns("timing"),
    partition=_BY_SENT_DAY,
)
# An hour is provisional if a repair wrote it before publication. Its missed requests are buffered until then.
UTC_HOURS = Table(
    "utc_hourly_totals",
    {"utc_hour": "timestamp"} | _bigint_columns("no_of_clients") | _METHOD_COUNTS,
    bookkeeping={"provisional": "boolean"},
)
MISSED_REQUESTS = Table(
    "missed_requests",
    {"utc_hour": "timestamp", "instant": "bigint", "fingerprint": "binary"}
    | _string_columns("client_ip", "method"),
)
SESSIONS = Table(
    "client_sessions",
    _string_columns("client_ip")
    | {"session_start": "timestamp_ntz", "session_end": "timestamp_ntz"}
    | _bigint_columns("requests"),
    partition=_BY_SLOT,
)
ERROR_ALERTS = Table(
    "error_alerts",
    {"window_start": "timestamp", "window_end": "timestamp"}
    | _bigint_columns("requests", "errors")
    | {"error_rate": "double"},
)
ERROR_WINDOWS = replace(ERROR_ALERTS, name="error_windows")
COUNTED_MESSAGES = replace(SEEN_MESSAGES, name="counted_messages")

# The warehouse star schema. Each dimension is keyed by the fact table's foreign key to its ``row_id``.
DIMENSIONS = {
    "client_id": Table("dim_client", _ROW_ID | _string_columns("client_ip")),
    "request_id": Table("dim_request", _ROW_ID | _string_columns("request")),
    "agent_id": Table("dim_agent", _ROW_ID | _string_columns("user_agent")),
}
REQUEST_FACTS = Table(
    "fact_requests",
    _ROW_ID
    | _bigint_columns(*DIMENSIONS)
    | {"logged_at": "timestamp_ntz", "method": "string", "status_code": "int"}
    | {"size_bytes": "bigint", "referer_present": "string"},
)

# Warehouse target table for the consumption check.
CONSUMPTION_SAMPLE = Table("test_transaction_details", CLEANSED.columns)
# Daily sketches of the distinct clients in each section.
REACH_SKETCHES = Table(
    "reach_sketches", {"log_date": "date", "section": "string", "clients": "binary"}
)
