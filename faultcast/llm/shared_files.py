"""Executor-side access to shared storage, for data that many tasks read but that is too large to fit in memory."""

from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def read_parquet_batches(folder: str, n_rows: int) -> Iterator[pa.RecordBatch]:
    """Stream a Spark-written Parquet table in batches of up to ``n_rows`` rows."""
    file_system, path = resolve_filesystem(folder)
    for entry in file_system.get_file_info(fs.FileSelector(path)):
        if entry.base_name.startswith("part-"):
            with pq.ParquetFile(entry.path, filesystem=file_system) as file:
                yield from file.iter_batches(n_rows, use_threads=False)


def read_parquet_row_group(
    uri: str, row_group: int, columns: Sequence[str]
) -> pa.Table:
    """Read one row group of a Parquet file, given its URI from Spark's ``_metadata.file_path``."""
    file_system, path = resolve_filesystem(unquote(uri))
    with pq.ParquetFile(path, filesystem=file_system) as file:
        return file.read_row_group(row_group, list(columns), use_threads=False)
