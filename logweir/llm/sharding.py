"""Shard a corpus into Parquet files and reshard it with minimal data movement.

A shard set is defined by a manifest that lists each shard's files. Resharding solves a minimum-cost flow from the old
sizes to the new capacities and rewrites only the files with rows to move. The new manifest references the other files
in place and is written last. Existing files are never modified or deleted, so an interrupted run leaves the old set
usable.

A document's size is the UTF-8 byte length of its text plus one, so null and empty texts have size one. Every row is
assigned exactly once, regardless of its id and including duplicates. Texts are never split, however long. Empty input
produces shards with no files.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple, Self
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.llm.lookups import column, unique_column_name
from logweir.llm.transfers import Transfer, plan_transfers
from logweir.session import shuffle_partitions
from logweir.sources.filesystem import StoragePath
from logweir.sources.scratch import checkpoint

_MANIFEST = "_manifest.json"
_MIN_FILES_PER_SHARD = 2
_MIN_SKEW_BYTES = 1 << 20

# Each scan broadcasts a path and a few numbers per file, a few megabytes in total.
_FILES_PER_SCAN = 10_000

# Duplicate texts in a file move as one block, unless they exceed this fraction of the smallest shard.
_MAX_BLOCK_FRACTION = 1 / 16

_BYTE_RANGES_TYPE = pa.list_(pa.struct({"end": pa.int64(), "shard": pa.int32()}))
_ROUTE_SCHEMA = pa.schema(
    {"file": pa.string(), "stretches": _BYTE_RANGES_TYPE, "task": pa.int32()}
)
_PLACEMENT_SCHEMA = pa.schema(
    {"file": pa.string(), "shard": pa.int32(), "first_slot": pa.int64()}
)


class ShardFile(NamedTuple):
    shard: int
    path: str
    rows: int
    size: int


@dataclass(frozen=True)
class ShardSet:
    """The schema of a sharded corpus and its data files, in read order."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        manifest = json.loads((StoragePath(spark, location) / _MANIFEST).read_text())
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            tuple(map(ShardFile._make, manifest["files"])),
        )

    def save(self, location: str) -> Self:
        manifest = {"schema": self.schema.jsonValue(), "files": self.files}
        (StoragePath(self.spark, location) / _MANIFEST).write_text(json.dumps(manifest))
        return self

    def sizes(self) -> Counter:
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def read(self) -> DataFrame:
        """Read all documents, adding or replacing ``shard`` and ``slot`` (the zero-based row index in the shard)."""
        placements, row_counts = [], Counter()
        for file in self.files:
            placements.append(
                {
                    "file": file.path,
                    "shard": file.shard,
                    "first_slot": row_counts[file.shard],
                }
            )
            row_counts[file.shard] += file.rows
        data_columns = [
            F.col("row")[name].alias(name)
            for name in self.schema.names
            if name.lower() not in ("shard", "slot")
        ]
        return _read_shard_files(self, placements, _PLACEMENT_SCHEMA).select(
            *data_columns, "shard", F.expr("first_slot + place AS slot")
        )


def stored_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(
    docs: DataFrame, num_shards: int, location: str, file_bytes: int = 256 << 20
) -> ShardSet:
    """Hash-partition documents by text and write the shards to a new directory. Duplicates can skew shard sizes.

    Each file holds about `file_bytes` of text, or less if that would leave tasks idle. Duplicate texts are co-located
    in one file unless they would overflow it. Such groups, always fewer than the number of files, are salted by id.
    """
    if min(num_shards, file_bytes) < 1:
        raise ValueError("there must be at least one shard, and room in a file")
    text_hash = F.xxhash64("text")
    group_sizes = checkpoint(
        docs.groupBy(text_hash.alias("content")).agg(
            F.sum(stored_size(F.col("text"))).alias("size")
        )
    )
    total_bytes = group_sizes.agg(F.sum("size")).first()[0] or 0
    tasks_per_shard = shuffle_partitions(docs.sparkSession) // num_shards
    num_files = num_shards * max(
        math.ceil(total_bytes / num_shards / file_bytes),
        tasks_per_shard,
        _MIN_FILES_PER_SHARD,
    )
    skewed_groups = group_sizes.filter(
        F.col("size") > max(total_bytes // num_files, _MIN_SKEW_BYTES)
    ).collect()
    partition_hash = F.when(
        text_hash.isin([group.content for group in skewed_groups]),
        F.xxhash64("text", "doc_id"),
    ).otherwise(text_hash)
    shard = unique_column_name(docs, "shard")
    partitioned = docs.withColumn(
        shard, F.pmod(partition_hash, F.lit(num_files)).cast("int")
    ).repartitionById(num_files, shard)
    partitioned = partitioned.withColumn(shard, F.col(shard) % num_shards)
    return ShardSet(
        docs.sparkSession, docs.schema, _write_shard_files(partitioned, shard, location)
    ).save(location)


def balanced_capacities(shards: ShardSet, num_shards: int) -> list[int]:
    total_bytes = shards.sizes().total()
    return [(total_bytes + shard) // num_shards for shard in range(num_shards)]


def reshard(
    shards: ShardSet,
    capacities: Sequence[int],
    location: str,
    zones: Mapping[int, Hashable] | None = None,
) -> ShardSet:
    """Redistribute rows into shards 0, 1, ... with the given byte capacities, writing affected files to a new directory.

    Transfers are rounded to whole blocks, so each end of a transfer can be off by half a block. See `plan_transfers`
    for `zones`.
    """
    routes = _plan_file_routes(
        shards, plan_transfers(shards.sizes(), capacities, zones)
    )
    unchanged_files = tuple(
        file
        for file, route in routes.items()
        if [shard for _, shard in route] == [file.shard]
    )
    for file in unchanged_files:
        del routes[file]
    whole_file_routes, split_file_routes = (
        [
            {"file": file.path, "stretches": route}
            for file, route in routes.items()
            if (len(route) > 1) == is_split
        ]
        for is_split in (False, True)
    )
    max_block_bytes = int(
        min(filter(None, capacities), default=0) * _MAX_BLOCK_FRACTION
    )
    routed_rows = _read_shard_files(shards, whole_file_routes, _ROUTE_SCHEMA).select(
        "row", F.col("stretches")[0].shard.alias("shard")
    )
    routed_rows = routed_rows.union(
        _assign_blocks(shards, split_file_routes, max_block_bytes)
    )
    shard = unique_column_name(routed_rows.select("row.*"), "shard")
    new_files = _write_shard_files(
        routed_rows.select("row.*", F.col("shard").alias(shard)), shard, location
    )
    return ShardSet(shards.spark, shards.schema, unchanged_files + new_files).save(
        location
    )


def write_balanced_shards(docs: DataFrame, num_shards: int, location: str) -> ShardSet:
    """Write hash-partitioned shards and rebalance them to near-equal size. `ShardSet.open` loads them from `location`."""
    initial_shards = write_shards(docs, num_shards, f"{location}/dealt")
    return reshard(
        initial_shards,
        balanced_capacities(initial_shards, num_shards),
        f"{location}/levelled",
    ).save(location)


def _plan_file_routes(
    shards: ShardSet, transfers: Sequence[Transfer]
) -> dict[ShardFile, list[tuple[int, int]]]:
    """Map each shard's transfers onto its files, retained bytes first, as (end offset, target shard) pairs per file.

    Within a file the longest byte range comes first. It takes the large blocks, leaving small ones at the boundaries.
    """
    byte_ranges = defaultdict(list)
    planned_bytes = Counter()
    for source, target, size in sorted(
        transfers, key=lambda transfer: transfer.old != transfer.new
    ):
        byte_ranges[source].append(
            (planned_bytes[source], planned_bytes[source] + size, target)
        )
        planned_bytes[source] += size
    routes, shard_offsets = {}, Counter()
    for file in shards.files:
        file_start, file_end = (
            shard_offsets[file.shard],
            shard_offsets[file.shard] + file.size,
        )
        overlaps = (
            (min(end, file_end) - max(start, file_start), target)
            for start, end, target in byte_ranges[file.shard]
        )
        lengths, targets = zip(
            *sorted((overlap for overlap in overlaps if overlap[0] > 0), reverse=True)
        )
        routes[file] = list(zip(accumulate(lengths), targets))
        shard_offsets[file.shard] = file_end
    return routes


def _assign_blocks(
    shards: ShardSet, routes: Sequence[dict], max_block_bytes: int
) -> DataFrame:
    """Assign each block to the byte range containing its midpoint. Small blocks sort last, near the range boundaries.

    Each file gets its own task, which hash partitioning by file name would not guarantee.
    """
    df = _read_shard_files(
        shards,
        [route | {"task": task} for task, route in enumerate(routes)],
        _ROUTE_SCHEMA,
    )
    duplicates_window = Window.partitionBy("task", "content")
    file_window = Window.partitionBy("task").orderBy(
        F.desc("group_size"), "content", "part"
    )
    midpoint = F.sum("size").over(file_window) - F.col("block_size") / 2
    fits_in_block = F.col("group_size") <= max_block_bytes
    return (
        df.repartitionById(max(len(routes), 1), "task")
        .withColumns(
            {"size": stored_size(F.col("row.text")), "content": F.xxhash64("row.text")}
        )
        .withColumn("group_size", F.sum("size").over(duplicates_window))
        .withColumn("part", F.when(~fits_in_block, F.col("place")))
        .withColumn(
            "block_size",
            F.when(fits_in_block, F.col("group_size")).otherwise(F.col("size")),
        )
        .withColumn("middle", midpoint)
        .selectExpr(
            "row",
            "filter(stretches, stretch -> stretch.end >= middle)[0].shard AS shard",
        )
    )


def _read_shard_files(
    shards: ShardSet, entries: Sequence[dict], schema: pa.Schema
) -> DataFrame:
    """Read the files in `entries`, returning each document as a ``row`` struct with its index (``place``) and file entry.

    Long file lists are split across several scans, so that no broadcast grows with the corpus and no text is shuffled.
    """
    batch_starts = range(0, max(len(entries), 1), _FILES_PER_SCAN)
    return reduce(
        DataFrame.union,
        (
            _scan_files(shards, entries[i : i + _FILES_PER_SCAN], schema)
            for i in batch_starts
        ),
    )


def _scan_files(
    shards: ShardSet, entries: Sequence[dict], schema: pa.Schema
) -> DataFrame:
    scan = shards.spark.read.schema(shards.schema).parquet(
        *(unquote(entry["file"]) for entry in entries)
    )
    metadata = scan.metadataColumn("_metadata")
    df = scan.select(
        F.struct(*map(column, scan.columns)).alias("row"),
        metadata.file_path.alias("file"),
        metadata.row_index.alias("place"),
    )
    return df.join(
        F.broadcast(
            shards.spark.createDataFrame(pa.Table.from_pylist(entries, schema))
        ),
        "file",
    )


def _write_shard_files(
    df: DataFrame, shard: str, location: str
) -> tuple[ShardFile, ...]:
    """Write `df` partitioned by shard and return per-file statistics. Collects one row per file to the driver."""
    sorted_df = df.sortWithinPartitions(shard, F.xxhash64("text"), "doc_id")
    sorted_df.write.partitionBy(shard).parquet(location, compression="zstd")
    written_df = df.sparkSession.read.schema(df.schema).parquet(location)
    by_file = written_df.groupBy(
        shard, written_df.metadataColumn("_metadata").file_path
    )
    return tuple(
        sorted(
            map(
                ShardFile._make,
                by_file.agg(F.count("*"), F.sum(stored_size(F.col("text")))).collect(),
            )
        )
    )
