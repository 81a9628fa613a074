"""Synthetic log lines, rows and snapshots for the tests. Malformed values are intentional."""

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logweir.sources.snapshot import SNAPSHOT_COLUMNS, table_location

NEW_YEAR = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the datetime at the given offset in seconds from the start of 2024."""
    return NEW_YEAR + timedelta(seconds=seconds)


def log_time(time: datetime) -> str:
    return time.strftime("%d/%b/%Y:%H:%M:%S")


def layer_time(time: datetime) -> str:
    return time.strftime("%m/%d/%Y %H:%M:%S")


def log_line(
    client: str = "10.0.0.1",
    second: int = 0,
    request: str = "GET /",
    status: object = 200,
) -> str:
    return f'{client} - - [{log_time(at(second))} +0000] "{request} HTTP/1.1" {status} 512 "-" "Navix/5.0 (w64)" "-"'


# Covers duplicates within and across files, a late-arriving line, a year boundary, a method with no
# aggregate count, and malformed lines.
LOG_FILES = {
    "a.log": [
        log_line(second=-1),
        log_line(),
        log_line(),
        log_line("10.0.0.2", 5, "POST /a-b"),
        "",
        "junk",
    ],
    "b é.log": [
        log_line(),
        log_line("10.0.0.2", 5, "POST /ab"),
        log_line("10.0.0.3", 3600, "PUT /"),
        "junk",
    ],
    "c.log": [
        log_line(second=-2, request="HEAD /", status="-"),
        log_line(second=86_400),
        log_line(second=-1),
    ],
}


def message(offset: int, line: str | None, sent: float, partition: int = 0) -> tuple:
    return (
        partition,
        offset,
        at(sent).replace(tzinfo=UTC),
        None if line is None else f"{line}\n",
    )


def detail(
    row_id: int,
    client: str | None = "10.0.0.1",
    second: int | None = 0,
    method: str = "GET",
    request: str | None = "/",
    status: object = 200,
    size: str | None = "0.512 KB",
    agent: str | None = "Navix/5.0",
    referred: str = "Y",
) -> tuple:
    """Build a curated row, or a cleansed row if `status` is a string."""
    time = None if second is None else layer_time(at(second))
    return row_id, client, time, method, request, status, size, agent, referred


def arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in SNAPSHOT_COLUMNS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of the named snapshot table."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        "access_lines",
        [(line_id, "web.log", line) for line_id, line in enumerate(lines)],
    )


def write_log(folder: object, file_name: str, lines: Iterable[str]) -> None:
    log_dir = Path(str(folder).removeprefix("file:"))
    log_dir.mkdir(parents=True, exist_ok=True)
    (log_dir / file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )


def write_snapshot(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a snapshot with the given rows and return its path. Omitted tables are written empty."""
    for table_name in SNAPSHOT_COLUMNS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, ())),
            table_location(str(folder), table_name),
        )
    return str(folder)


CLIENTS = (
    "10.0.0.17",
    "10.0.0.9",
    "10.0.0.100",
    "10.0.1.255",
    "255.255.255.255",
    "010.0.0.1",
    "2001:db8::1",
    "-",
    "é",
)
METHODS = ("GET", "GET", "GET", "POST", "HEAD", "get", "PUT")
TARGETS = (
    "/",
    "/item/1",
    "/item/2?a=%20",
    "/item/2?a=20",
    "/basket",
    "/checkout",
    "/media/a.jpg",
    "?=",
    "*",
    "/Ä,-",
)
STATUSES = (
    "200",
    "200",
    "200",
    "304",
    "404",
    "404",
    "500",
    "503",
    "000",
    "2x0",
    "-",
    "+200",
    "99999999999",
)
SIZES = (
    "0",
    "1",
    "178",
    "1000",
    "1005",
    "32900",
    "007",
    "999999999999999",
    "1000000000000000",
    "-",
    "1e3",
    "١٢",
)
REFERRERS = (
    "-",
    "NA",
    "N-A",
    "%,",
    "https://shop.example/",
    "https://shop.example/item/1?x",
    "https://Far-Away.example:8080/a",
    "http://İ.example#b",
    "://",
    " padded ",
)
AGENTS = ("Navix/5.0",) * 2 + (
    "RoBOT mobile",
    "TABLET Mobile",
    "a MOBİLE",
    "-",
    ' "quoted", \\ #',
    "😀",
    "x" * 5000,
)
ZONES = ("+0000", "+0000", "+0000", "+0530", "-0800", "+1800", "+1801", "+0560", "0000")
BAD_LOG_TIMES = (
    "31/Feb/2024:00:00:00",
    "01/Jan/2024:24:00:00",
    "1/Jan/2024:00:00:00",
    "01/Foo/2024:00:00:00",
    "bad",
)
BAD_LAYER_TIMES = (
    "02/30/2024 00:00:00",
    "01/01/2024 00:00:60",
    "1/1/2024 00:00:00",
    "01/01/2024 00:00:00\n",
    "",
    None,
)
KB_SIZES = (
    "0.0 KB",
    "1.005 KB",
    "32.9 KB",
    "999999999999.999 KB",
    "1 KB",
    "1.0000 KB",
    "",
    None,
)


class _EdgeCaseGenerator(random.Random):
    """Samples from small value pools so that ties, duplicates and boundary values are common."""

    def time(self) -> datetime:
        # Cluster timestamps around the year boundary, New York's DST gap and the Unix epoch (a reset clock).
        base_times = [
            NEW_YEAR + timedelta(days=days) for days in (0, 0, 0, 1, 2, 3, 4, 9)
        ]
        base_time = self.choice(
            [*base_times, datetime(2024, 3, 10, 2, 30), datetime(1970, 1, 1)]
        )
        return base_time + timedelta(
            seconds=self.choice((-3600, -1800, -60, 0, 0, 300, 1800, 3600))
            + self.randint(-1, 1)
        )

    def log_time(self, time: datetime) -> str:
        if self.random() < 0.05:
            return self.choice(BAD_LOG_TIMES)
        return self.choice((str, str, str.upper))(log_time(time))

    def client(self) -> str:
        return CLIENTS[0] if self.random() < 0.4 else self.choice(CLIENTS)

    def or_missing(self, value: str) -> str | None:
        return self.choice((None, "")) if self.random() < 0.06 else value

    def line(self, time: datetime) -> str | None:
        agent = self.choice(AGENTS).replace('"', '\\"')
        request = self.choice(
            (f"{self.choice(METHODS)} {self.choice(TARGETS)} HTTP/1.1",) * 9
            + ("-", "", "GET  /")
        )
        line = (
            f'{self.client()} - - [{self.log_time(time)} {self.choice(ZONES)}] "{request}" {self.choice(STATUSES)} '
            f'{self.choice(SIZES)} "{self.choice(REFERRERS)}" "{agent}" "-"'
        )
        malformed_lines = (
            line[: self.randrange(min(len(line), 150))],
            f"{line} extra",
            f" {line}",
            "",
            "   ",
            "junk",
            None,
        )
        return self.choice(malformed_lines) if self.random() < 0.25 else line

    def message(self, offset: int, time: datetime, line: str | None) -> tuple:
        delay = timedelta(
            seconds=self.choice((0, 0, 5, 5, 3600, 3600.000001, -0.000001, 90_000))
        )
        payload = line and line + self.choice(("\n", "\n", "\n", ""))
        return self.randrange(3), offset, (time + delay).replace(tzinfo=UTC), payload

    def raw_row(self) -> list[str | None]:
        pools = (
            METHODS,
            TARGETS,
            STATUSES,
            SIZES,
            REFERRERS,
            (*AGENTS, "two\nlines\r"),
        )
        return [
            self.or_missing(value)
            for value in (
                self.client(),
                self.log_time(self.time()),
                *map(self.choice, pools),
            )
        ]

    def cleansed_row(self) -> list[str | None]:
        time = (
            self.choice(BAD_LAYER_TIMES)
            if self.random() < 0.05
            else layer_time(self.time())
        )
        method, target, status = (
            self.choice(pool) for pool in (METHODS, TARGETS, (*STATUSES, " 200 "))
        )
        values = (
            self.client(),
            time,
            method,
            target,
            status,
            self.choice(KB_SIZES),
            self.choice(AGENTS),
        )
        return [*map(self.or_missing, values), self.choice("YN")]

    def with_copies(self, rows: list) -> list:
        """Return the rows plus some duplicates in random order. The first row is added another 100 times."""
        rows = [*rows, *self.choices(rows, k=len(rows) // 5), *[rows[0]] * 100]
        return self.sample(rows, len(rows))

    def numbered(self, rows: list) -> list[tuple]:
        return [
            (row_id, *row)
            for row_id, row in zip(self.sample(range(-50, 2**40), len(rows)), rows)
        ]


def _cast_status_to_int(cleansed_row: list) -> list:
    status = cleansed_row[4] or ""
    return [
        *cleansed_row[:4],
        int(status) if status.isdigit() and len(status) == 3 else None,
        *cleansed_row[5:],
    ]


def write_edge_case_snapshot(folder: Path, size: int = 900) -> str:
    """Write a small snapshot with many ties, duplicates, boundary values and malformed values."""
    rng = _EdgeCaseGenerator(7)
    timestamped_lines = rng.with_copies(
        [(time, rng.line(time)) for time in (rng.time() for _ in range(size))]
    )
    offsets = sorted(
        rng.sample(range(2**16 - size, 2**16 + size), len(timestamped_lines) - 1)
    ) + [2**40]
    messages = [
        rng.message(offset, *timestamped_line)
        for offset, timestamped_line in zip(offsets, timestamped_lines)
    ]
    cleansed_rows = rng.with_copies([rng.cleansed_row() for _ in range(size)])
    curated_rows = rng.with_copies(
        [
            _cast_status_to_int(row)
            for row in cleansed_rows[:100]
            + [rng.cleansed_row() for _ in range(3 * size)]
        ]
    )
    hours = {layer_time(rng.time())[:13] for _ in range(size)} | {
        "13/01/2024 00",
        "01/01/2024 24",
        "bad",
    }
    history_keys = [
        (hour, client)
        for hour in sorted(hours)
        for client in (*CLIENTS, None, "", 'a,"b" ')
    ]
    history_keys = rng.sample(history_keys, len(history_keys) // 2)
    history_rows = [
        (*key, *(rng.choice((0, 0, 1, 2, 40)) for _ in range(3)))
        for key in history_keys
    ]
    return write_snapshot(
        folder,
        access_lines=[
            (3 * n, f"wéb {rng.randrange(5)}.log", line)
            for n, (_, line) in enumerate(timestamped_lines)
        ],
        topic_messages=rng.with_copies(messages),
        raw_log_details=rng.numbered(
            rng.with_copies([rng.raw_row() for _ in range(size)])
        ),
        cleansed_log_details=rng.numbered(cleansed_rows),
        curated_log_details=rng.numbered(curated_rows),
        device_hour_history=rng.numbered(history_rows),
        crawler_labels=[
            (ip, (True, False, None)[n % 3], date(2024, 1, 5 + n))
            for n, ip in enumerate(CLIENTS)
        ],
    )
