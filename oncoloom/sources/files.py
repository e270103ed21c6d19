"""List and read landing files on the executors.

A landing area holds one small file per sample. Spark's file sources keep the entire listing on
the driver, cannot read only the files listed in a DataFrame, and skip empty files and names that
start with ``_`` or ``.``, all of which ingestion must account for. This module keeps the listing
in a DataFrame instead. Python only handles I/O; the text is parsed in the JVM.

A ``dir_path`` is a URI, a path on ``fs.defaultFS`` as elsewhere in Spark, or relative to ``root``.
"""

import io
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oncoloom.schema import FILE_KEY
from oncoloom.sources.folders import Folder

BLOCK_BYTES = 16 * 1024 * 1024
_TASK_BYTES = 128 * 1024 * 1024
# Opening a file or listing a directory takes about as long as parsing this much text.
_REQUEST_COST_BYTES = 256 * 1024
# A few tasks per core mitigate stragglers. More would only add startup time and shuffle files.
_MAX_WAVES = 3

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FILE_COLUMNS = "dir_path string, file_name string"
_READ_COLUMNS = f"{_FILE_COLUMNS}, read_error string"


class Storage:
    """Resolves paths under a root, also on executors, caching one connection per bucket or host."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self._home = _URI_PATTERN.fullmatch(Folder(spark, ".").uri).groupdict()
        self._prefix = [root.rstrip("/")] if root else []
        self._connections: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, *segments: str) -> tuple[fs.FileSystem, str]:
        """Return the file system and path for a location. Names are never URL-decoded."""
        location = "/".join([*self._prefix, *segments])
        uri = _URI_PATTERN.fullmatch(location)
        uri = uri or self._home | {"path": posixpath.join(self._home["path"], location)}
        if uri["scheme"] == "file":
            return fs.LocalFileSystem(), uri["path"]
        origin = (
            f"{_ARROW_SCHEMES.get(uri['scheme'], uri['scheme'])}://{uri['host'] or ''}/"
        )
        if origin not in self._connections:
            self._connections[origin] = fs.FileSystem.from_uri(origin)
        filesystem, base_path = self._connections[origin]
        return filesystem, base_path.rstrip("/") + uri["path"]

    def open(self, file: dict) -> io.BufferedReader:
        """Open the file identified by a row's ``dir_path`` and ``file_name``."""
        filesystem, path = self.resolve(file["dir_path"], file["file_name"])
        return io.BufferedReader(filesystem.open_input_file(path))


Visitor = Callable[[Storage, dict], Iterable[dict]]


@dataclass(frozen=True)
class _Workers:
    """Runs file I/O in a fixed number of tasks, as AQE would coalesce the tiny file listing."""

    root: str | None
    n_tasks: int

    @classmethod
    def sized_for(
        cls, spark: SparkSession, root: str | None, n_requests: int, n_bytes: int = 0
    ) -> "_Workers":
        """Choose enough tasks to keep all cores busy, and more only if the data size requires."""
        cost_bytes = n_bytes + n_requests * _REQUEST_COST_BYTES
        n_cores = spark.sparkContext.defaultParallelism
        n_waves = min(_MAX_WAVES, max(1, cost_bytes // (n_cores * _TASK_BYTES)))
        target_parallelism = min(n_waves * n_cores, cost_bytes // BLOCK_BYTES)
        return cls(root, max(1, target_parallelism, n_bytes // _TASK_BYTES))

    def visit(self, df: DataFrame, visitor: Visitor, columns: str) -> DataFrame:
        """Repartition ``df`` across the tasks and flat-map ``visitor`` over its rows."""
        storage = Storage(df.sparkSession, self.root)
        schema = StructType.fromDDL(columns)
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = (
                    row for item in batch.to_pylist() for row in visitor(storage, item)
                )
                yield from _to_record_batches(rows, arrow_schema)

        repartitioned_df = df.repartition(self.n_tasks, F.xxhash64(*df.columns))
        return repartitioned_df.mapInArrow(process_partition, schema)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of about ``BLOCK_BYTES`` of text to bound task memory."""
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(row)
        n_chars += sum(len(value) for value in row.values() if isinstance(value, str))
        if n_chars >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _capture_read_errors(visitor: Visitor) -> Visitor:
    """Wrap a visitor to record I/O errors in ``read_error``. Existing error rows pass through."""

    def wrapper(storage: Storage, item: dict) -> list[dict]:
        try:
            return [item] if item.get("read_error") else list(visitor(storage, item))
        except OSError as error:
            return [item | {"read_error": f"{type(error).__name__}: {error}"}]

    return wrapper


class Sizes(NamedTuple):
    """File size statistics used to plan reads. Statistics for a superset of the files also work."""

    n_files: int
    total_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, files: DataFrame) -> "Sizes":
        """Compute size statistics for a file listing."""
        stats = files.selectExpr(
            "count(*)", "sum(size_bytes)", "max(size_bytes)"
        ).first()
        return cls(*(value or 0 for value in stats))


def _list_directory_files(storage: Storage, directory: dict) -> Iterator[dict]:
    filesystem, path = storage.resolve(directory["dir_path"])
    if filesystem.get_file_info(path).type == fs.FileType.Directory:
        for entry in filesystem.get_file_info(fs.FileSelector(path)):
            if entry.is_file:
                yield {
                    **directory,
                    "file_name": entry.base_name,
                    "size_bytes": entry.size,
                }


def list_files(directories: DataFrame, root: str | None = None) -> DataFrame:
    """List each directory non-recursively as ``dir_path``, ``file_name`` and ``size_bytes`` rows.

    Missing directories produce no rows.
    """
    distinct_df = directories.select("dir_path").distinct()
    workers = _Workers.sized_for(directories.sparkSession, root, distinct_df.count())
    return workers.visit(
        distinct_df, _list_directory_files, f"{_FILE_COLUMNS}, size_bytes bigint"
    )


def _read_whole_file(storage: Storage, file: dict) -> Iterator[dict]:
    with storage.open(file) as stream:
        yield {**file, "text": stream.read().decode(errors="replace")}


def read_texts(
    files: DataFrame, sizes: Sizes, root: str | None = None, report_errors: bool = False
) -> DataFrame:
    """Read each file in full into a ``text`` column, for non-splittable formats.

    A read error fails the task, which Spark retries. With ``report_errors``, it produces a row
    with the message in ``read_error`` instead.
    """
    workers = _Workers.sized_for(
        files.sparkSession, root, sizes.n_files, sizes.total_bytes
    )
    visitor = (
        _capture_read_errors(_read_whole_file) if report_errors else _read_whole_file
    )
    return workers.visit(
        files.select(*FILE_KEY), visitor, f"{_READ_COLUMNS}, text string"
    )


def _read_block(storage: Storage, block: dict) -> bytes:
    """Read the complete lines that begin in ``[start, end)``, or to EOF if ``end`` is None."""
    with storage.open(block) as stream:
        if block["start"] > 0:
            stream.seek(block["start"] - 1)
            stream.readline()
        if block["end"] is None:
            return stream.read()
        data = stream.read(max(0, block["end"] - stream.tell()))
        return data + stream.readline() if data and not data.endswith(b"\n") else data


def _count_block_lines(storage: Storage, block: dict) -> Iterator[dict]:
    yield {**block, "n_lines": _read_block(storage, block).count(b"\n")}


def _read_block_text(storage: Storage, block: dict) -> Iterator[dict]:
    if data := _read_block(storage, block):
        text = data.replace(b"\r\n", b"\n").removesuffix(b"\n").decode(errors="replace")
        yield {**block, "text": text}


def _plan_remaining_blocks(
    files: DataFrame, workers: _Workers, count_lines: Visitor, block_bytes: int
) -> DataFrame:
    """Return each file's blocks after the first, with ``first_line_no`` from a running count."""
    boundaries_expr = (
        f"explode(sequence({block_bytes}L, size_bytes - 1, {block_bytes})) AS end"
    )
    preceding_blocks_df = (
        files.where(F.col("size_bytes") > block_bytes)
        .selectExpr(*FILE_KEY, "size_bytes", boundaries_expr)
        .withColumn("start", F.col("end") - block_bytes)
    )
    columns = f"{_READ_COLUMNS}, size_bytes bigint, end bigint, n_lines bigint"
    next_line_no = (
        F.sum("n_lines").over(Window.partitionBy(*FILE_KEY).orderBy("end")) + 1
    )
    line_counts_df = workers.visit(preceding_blocks_df, count_lines, columns)
    return line_counts_df.withColumns(
        {"start": F.col("end"), "first_line_no": next_line_no}
    )


def read_lines(
    files: DataFrame,
    sizes: Sizes,
    root: str | None = None,
    report_errors: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read files as rows of ``dir_path``, ``file_name``, ``line_no`` (1-based) and ``line``.

    Lines end with LF or CRLF, and invalid UTF-8 is replaced with U+FFFD. A file larger than
    ``block_bytes`` is split across tasks, each of which knows its first line number, so lines are
    never shuffled. A read error fails the task, which Spark retries. With ``report_errors``, it
    produces a row with a null ``line`` and the message in ``read_error`` instead.
    """
    wrap = _capture_read_errors if report_errors else lambda visitor: visitor
    workers = _Workers.sized_for(
        files.sparkSession, root, sizes.n_files, sizes.total_bytes
    )
    blocks_df = files.selectExpr(
        *FILE_KEY, "size_bytes", "0L AS start", "1L AS first_line_no"
    )
    if sizes.largest_bytes > block_bytes:
        remaining_df = _plan_remaining_blocks(
            files, workers, wrap(_count_block_lines), block_bytes
        )
        blocks_df = blocks_df.unionByName(remaining_df, allowMissingColumns=True)
    end = F.col("start") + block_bytes
    blocks_df = blocks_df.withColumn("end", F.when(end < F.col("size_bytes"), end))
    columns = f"{_READ_COLUMNS}, first_line_no bigint, text string"
    lines_df = (
        workers.visit(blocks_df, wrap(_read_block_text), columns)
        .select(
            "*", F.posexplode_outer(F.split("text", "\n")).alias("position", "line")
        )
        .selectExpr(
            *FILE_KEY, "first_line_no + position AS line_no", "line", "read_error"
        )
    )
    return lines_df if report_errors else lines_df.drop("read_error")
