"""Read WARC archives in parallel splits, ignoring WARC records embedded in payloads.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it
only reports *candidates*: every header that parses, with the offset at which its successor would
start. The real records are those on the chain of successors from offset 0. Pointer jumping finds
that chain in O(log n) steps, first within each split and then across splits.
"""

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from oncoloom.llm.distribution import compute_num_partitions, stage_table
from oncoloom.operators.relational import first_per_key, skew_safe_join
from oncoloom.sources.files import Storage, list_files
from oncoloom.workspace import materialize

SPLIT_BYTES = 32 << 20
# Longer headers are not recognized; the file is reported as corrupt at that offset.
MAX_HEADER_BYTES = 1 << 20

_HEADER_RE = re.compile(
    rb"WARC/1\.[01]\r\n((?:[!-9;-~]+:[^\r\n]*\r\n|[ \t][^\r\n]*\r\n)+)\r\n"
)
_CONTENT_LENGTH_RE = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_LINE_FOLD_RE = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_BITS = 16 + zlib.MAX_WBITS
_INFLATE_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20

_LOCATION_KEY = ["file_name", "offset"]
_OFFSETS_TYPE = pa.list_(pa.int64())
_CANDIDATES_SCHEMA = pa.schema(
    {
        "dir_path": pa.string(),
        "file_name": pa.string(),
        "start": pa.int64(),
        "offsets": _OFFSETS_TYPE,
        "successors": _OFFSETS_TYPE,
        "exits": _OFFSETS_TYPE,
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


class WarcReadResult(NamedTuple):
    """Valid ``records``, plus the ``file_name`` and ``offset`` of any corruption in ``damage``."""

    records: DataFrame
    damage: DataFrame


def _links(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own index if it has none in this split."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _find_chain_ends(links: np.ndarray) -> np.ndarray:
    """Return the index of the last candidate in each candidate's chain."""
    for _ in range(len(links).bit_length()):
        links = links[links]
    return links


def _follow_chain(start_index: int, links: np.ndarray) -> np.ndarray:
    """Return a mask of the candidates reachable from ``start_index``, including itself."""
    reachable = np.arange(len(links)) == start_index
    for _ in range(len(links).bit_length()):
        reachable[links[reachable]] = True
        links = links[links]
    return reachable


class _FileSplit:
    """A buffered file split with split-relative positions. Later bytes are read on demand."""

    def __init__(self, stream: BinaryIO, start: int, size: int, file_size: int) -> None:
        self._stream = stream
        self._start = start
        self._left = file_size - start
        stream.seek(start)
        self._size = size
        self.data = stream.read(size + MAX_HEADER_BYTES)

    def positions_of(self, magic: bytes) -> Iterator[int]:
        position = -1
        while (
            position := self.data.find(magic, position + 1, self._size + len(magic) - 1)
        ) >= 0:
            yield position

    def read(self, position: int, size: int) -> bytes:
        if position + size <= len(self.data) or position >= self._left:
            return self.data[position : position + size]
        self._stream.seek(self._start + position)
        return self._stream.read(size)


def _find_record_end(data: bytes, position: int) -> int | None:
    """Return the end offset of the record at ``position``, or None if it has no valid header."""
    header = _HEADER_RE.match(data, position, position + MAX_HEADER_BYTES)
    length = header and _CONTENT_LENGTH_RE.search(header[1])
    return length and header.end() + int(length[1]) + len(_BLANK_LINE)


def _find_plain_candidates(split: _FileSplit) -> Iterator[tuple[int, int]]:
    for position in split.positions_of(b"WARC/1."):
        end = _find_record_end(split.data, position)
        if end and split.read(end - len(_BLANK_LINE), len(_BLANK_LINE)) == _BLANK_LINE:
            yield position, end


def _find_gzip_candidates(split: _FileSplit) -> Iterator[tuple[int, int]]:
    """Yield the start and end positions of gzip members that contain exactly one record."""
    for position in split.positions_of(_GZIP_MAGIC):
        inflater = zlib.decompressobj(_GZIP_BITS)
        end = position
        prefix = b""
        n_inflated = 0
        with suppress(zlib.error):
            while not inflater.eof and (chunk := split.read(end, _INFLATE_BYTES)):
                inflated = inflater.decompress(chunk)
                prefix += inflated[: MAX_HEADER_BYTES - len(prefix)]
                end, n_inflated = end + len(chunk), n_inflated + len(inflated)
        if inflater.eof and _find_record_end(prefix, 0) == n_inflated:
            yield position, end - len(inflater.unused_data)


def _scan_split(
    storage: Storage, split_bytes: int, place: dict
) -> Iterator[list[dict]]:
    """Scan a split for candidate offsets, their successors and the exit offset of each chain."""
    find_candidates = (
        _find_gzip_candidates
        if place["file_name"].endswith(".gz")
        else _find_plain_candidates
    )
    with storage.open(place) as stream:
        candidates = list(
            find_candidates(
                _FileSplit(stream, place["start"], split_bytes, place["size_bytes"])
            )
        )
    offsets, successors = (
        np.array(candidates, np.int64).reshape(-1, 2).T + place["start"]
    )
    exits = successors[_find_chain_ends(_links(offsets, successors))]
    yield [place | {"offsets": offsets, "successors": successors, "exits": exits}]


def _build_jump_table(candidates: DataFrame, origins: DataFrame) -> DataFrame:
    """Map each possible entry ``offset`` of a split to its chain's exit offset, ``target``."""
    exits = candidates.selectExpr(
        "file_name", "explode(array_distinct(exits)) AS offset"
    )
    jumps_expr = "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    jumps = candidates.selectExpr("file_name", jumps_expr)
    return jumps.join(origins.unionByName(exits), _LOCATION_KEY, "left_semi")


def _find_reachable_offsets(origins: DataFrame, jumps: DataFrame) -> DataFrame:
    """Return the origins and all offsets reachable from them, doubling the jump length per pass."""
    reachable = origins
    while True:
        new_offsets = materialize(
            reachable.join(jumps, _LOCATION_KEY).selectExpr(
                "file_name", "target AS offset"
            )
        )
        if new_offsets.isEmpty():
            return reachable
        reachable = reachable.unionByName(new_offsets)
        first_hops = jumps.selectExpr(
            "file_name", "offset AS origin", "target AS offset"
        )
        doubled_jumps = first_hops.join(jumps, _LOCATION_KEY).selectExpr(
            "file_name", "origin AS offset", "target"
        )
        jumps = materialize(doubled_jumps)


def _parse_record(record: bytes) -> dict:
    if record.startswith(_GZIP_MAGIC):
        record = zlib.decompress(record, _GZIP_BITS)
    header, fields = _HEADER_RE.match(record), {}
    for line in _LINE_FOLD_RE.sub(" ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]:
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip(" \t")
    http_header = None
    payload = record[header.end() : -len(_BLANK_LINE)]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    return {
        "fields": list(fields.items()),
        "http_header": http_header,
        "payload": payload,
    }


def _read_chain(storage: Storage, entry: dict) -> Iterator[list[dict]]:
    """Yield a split's records in batches, following the chain from the split's entry offset."""
    offsets = np.array(entry["offsets"])
    successors = np.array(entry["successors"])
    on_chain = _follow_chain(
        offsets.searchsorted(entry["offset"]), _links(offsets, successors)
    )
    batch = []
    with storage.open(entry) as stream:
        stream.seek(entry["offset"])
        for offset, end in zip(
            offsets[on_chain].tolist(), successors[on_chain].tolist()
        ):
            record = _parse_record(stream.read(end - offset))
            batch.append(record | {"file_name": entry["file_name"], "offset": offset})
            if end - batch[0]["offset"] >= _BATCH_BYTES:
                yield batch
                batch = []
    yield batch


def _map_splits(
    splits: DataFrame,
    n_tasks: int,
    process_split: Callable[[dict], Iterator[list]],
    schema: pa.Schema,
) -> DataFrame:
    """Process the splits in ``n_tasks`` partitions; their rows are too small to partition by size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from (
                    pa.RecordBatch.from_pylist(rows, schema)
                    for rows in process_split(split)
                )

    return splits.repartition(n_tasks).mapInArrow(
        process_partition, from_arrow_schema(schema)
    )


def read_warc(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> WarcReadResult:
    """Read the WARC archives in ``input_dir``, skipping names that start with ``_`` or ``.``.

    Files ending in ``.gz`` must use the conventional per-record gzip compression.
    Each record has a ``file_name``, an ``offset``, header ``fields`` keyed by lowercase name, an
    optional ``http_header`` and a ``payload``, which may be empty or larger than a split. Payloads
    are never shuffled. If a file's record chain breaks before EOF, the preceding records are
    returned and the offset is reported in ``damage``. Empty files and directories produce no rows
    in either result.
    """
    listing = list_files(
        spark.range(1, numPartitions=1).select(F.lit(input_dir).alias("dir_path"))
    )
    files = materialize(listing.where("size_bytes > 0 AND NOT file_name RLIKE '^[._]'"))
    n_tasks_by_size = compute_num_partitions(files, F.col("size_bytes"), SPLIT_BYTES)
    n_tasks = max(n_tasks_by_size, spark.sparkContext.defaultParallelism)
    storage = Storage(spark)

    splits = files.selectExpr(
        "*", f"explode(sequence(0, size_bytes - 1, {split_bytes})) AS start"
    )
    scan = partial(_scan_split, storage, split_bytes)
    candidates = stage_table(_map_splits(splits, n_tasks, scan, _CANDIDATES_SCHEMA))
    origins = files.selectExpr("file_name", "0L AS offset")
    jumps = materialize(_build_jump_table(candidates, origins))
    reachable = _find_reachable_offsets(origins, jumps)

    entries = reachable.join(jumps, _LOCATION_KEY, "left_semi")
    entries = entries.withColumn("start", F.expr(f"offset - offset % {split_bytes}"))
    splits_to_read = candidates.drop("exits").join(entries, ["file_name", "start"])
    records = _map_splits(
        splits_to_read, n_tasks, partial(_read_chain, storage), _RECORDS_SCHEMA
    )
    chain_ends = reachable.join(jumps, _LOCATION_KEY, "left_anti").join(
        files, "file_name"
    )
    return WarcReadResult(
        records, chain_ends.where("offset < size_bytes").select(*_LOCATION_KEY)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record a revisit refers to, or null.

    ``records`` is scanned twice and shuffled, so drop any unneeded payload data first.
    """
    records = records.drop("original")
    refers_to = F.col("fields")["warc-refers-to"]
    non_revisits = records.where(refers_to.isNull())
    originals = non_revisits.select(
        F.col("fields")["warc-record-id"].alias("_target"),
        F.struct(*columns).alias("original"),
    )
    originals = first_per_key(originals, ["_target"], ["_target"])
    revisits = records.where(refers_to.isNotNull()).withColumn("_target", refers_to)
    resolved = skew_safe_join(revisits, originals, ["_target"], "left").drop("_target")
    return resolved.unionByName(non_revisits, allowMissingColumns=True)
