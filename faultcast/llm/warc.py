"""Read and write web archives (WARC) as a chunked record table, with one row per record id and chunk number.

Tasks stream archives to and from shared storage, buffering a few chunks at a time, so a record may be larger
than an executor's memory. See :mod:`faultcast.llm.warc_records` for the schema.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultcast.functions.sql import aggregate
from faultcast.llm.batches import map_batches, slice_by_bytes
from faultcast.llm.shared_files import resolve_filesystem
from faultcast.llm.warc_records import (
    CHUNK_SCHEMA,
    RECORD_SCHEMA,
    read_records,
    write_records,
)
from faultcast.operators.joins import Lookup
from faultcast.session import shuffle_partitions
from faultcast.storage import exists, qualify_path

CHUNK_BYTES = 1 << 16

_SEGMENT_SCHEMA = "file string, start long, length long"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def split_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each record's ``payload`` into chunk rows. A null payload is treated as empty."""
    filled = records.withColumn("payload", F.expr("nvl(payload, X'')"))
    with_size = filled.withColumn("payload_bytes", F.length("payload").cast("long"))
    record_cols = StructType.fromDDL(RECORD_SCHEMA).names
    exploded = with_size.selectExpr(
        *record_cols,
        "payload",
        f"explode(sequence(0, greatest(payload_bytes - 1, 0) div {chunk_bytes})) AS chunk_no",
    )
    return exploded.selectExpr(
        *record_cols,
        "chunk_no",
        f"(chunk_no + 1) * {chunk_bytes} >= payload_bytes AS is_last",
        f"substring(payload, int(chunk_no * {chunk_bytes}) + 1, {chunk_bytes}) AS data",
    )


def regroup_record_chunks(chunks: DataFrame) -> DataFrame:
    """Co-locate, deduplicate and sort each record's chunks after a shuffle."""
    deduplicated = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_no"]
    )
    return deduplicated.sortWithinPartitions("record_id", "chunk_no")


def _write_partition(
    folder: str, level: int, segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in batches
        for part in slice_by_bytes(batch["data"])
        for row in batch[part].to_pylist()
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    file_system, base_path = resolve_filesystem(folder)
    file_name = f"crawl-{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}.warc.gz"
    file_system.create_dir(base_path)
    offsets = [0, 0]
    with file_system.open_output_stream(
        f"{base_path}/{file_name}", compression=None, buffer_size=1 << 20
    ) as archive:
        for size in write_records(chain([first_chunk], chunks), archive, level):
            if offsets[-1] - offsets[-2] >= segment_bytes:
                offsets.append(size)
            offsets[-1] = size
    lengths = [end - start for start, end in zip(offsets, offsets[1:], strict=False)]
    yield pa.record_batch(
        {"file": [file_name] * len(lengths), "start": offsets[:-1], "length": lengths}
    )


def write_archives(
    chunks: DataFrame, folder: str, level: int = 3, segment_bytes: int = 32 << 20
) -> None:
    """Write a ``.warc.gz`` file per partition into a new folder, and a Parquet ``index`` of their segments.

    Each record's chunks must be contiguous and in order, as returned by :func:`split_payloads`,
    :func:`read_archives` and :func:`regroup_record_chunks`. Every task attempt writes a unique file and the
    index lists only committed files, so orphaned files from a lost executor are never read.
    """
    folder = qualify_path(chunks.sparkSession, folder)
    projected = chunks.select(
        *StructType.fromDDL(RECORD_SCHEMA).names, "chunk_no", "is_last", "data"
    )
    segments = map_batches(
        projected,
        partial(_write_partition, folder, level, segment_bytes),
        _SEGMENT_SCHEMA,
    )
    segments.write.parquet(f"{folder}/index")


def _read_segments(
    chunk_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for segment in (row for batch in batches for row in batch.to_pylist()):
        file_system, path = resolve_filesystem(segment["path"])
        with file_system.open_input_file(path) as archive:
            stream = archive.get_stream(segment["start"], segment["length"])
            uncompressed = (
                pa.CompressedInputStream(stream, "gzip")
                if path.endswith(".gz")
                else stream
            )
            for chunk in read_records(
                io.BufferedReader(uncompressed, 1 << 16), chunk_bytes
            ):
                buffer.append(chunk)
                n_bytes += (
                    len(chunk["data"]) + len(chunk["http_head"] or b"") + _ROW_BYTES
                )
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder of archives as a chunk table. A corrupt archive raises an error instead of dropping records.

    With an index, the segments of a file are read in parallel. Without one, each ``.warc`` or
    ``.warc.gz`` file is streamed by a single task.
    """
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/index"):
        listing = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/index")
        segments = listing.select(
            F.concat(F.lit(f"{folder}/"), "file").alias("path"), "start", "length"
        )
    else:
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.{warc,warc.gz}")
            .load(folder)
        )
        segments = listing.selectExpr("path", "0L AS start", "length")
    read_fn = partial(
        _read_segments, chunk_bytes, to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))
    )
    return segments.repartition(shuffle_partitions(spark), "path", "start").mapInArrow(
        read_fn, CHUNK_SCHEMA
    )


def _record_id(page_id_col: str) -> str:
    """Build the SQL for a name-based UUID, so a revisit can derive its response's record id without a lookup."""
    md5_expr = f"md5(concat_ws(' ', {page_id_col}, payload_sha1))"
    return f"regexp_replace({md5_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build one record per row of ``pages`` (``page_id``, ``url``, ``html``), with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the
    response, and the others are revisit records that refer to it and have no payload.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null id sorts lowest.
    Rows with the same id and payload produce duplicate records. Other columns are ignored.
    """
    bodies = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(html, '')) AS body",
    )
    hashed = bodies.withColumn("payload_sha1", F.sha1("body"))
    large_pages = hashed.where(F.length("body") >= min_revisit_bytes)
    payload_groups = aggregate(
        large_pages,
        ["payload_sha1"],
        {"response": "max(page_id)", "n_rows": "count(*)"},
    )
    duplicate_lookup = Lookup.of(payload_groups.where("n_rows > 1"), ["payload_sha1"])
    # Exclude small payloads from the join to avoid skew: the empty payload alone could overload a task.
    small_pages = hashed.where(F.length("body") < min_revisit_bytes)
    with_response = duplicate_lookup.attached(large_pages).unionByName(
        small_pages, allowMissingColumns=True
    )
    fields = {
        "WARC-Date": f"'{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}'",
        "WARC-Target-URI": "nvl(url, 'about:blank')",
        "WARC-Refers-To": f"nvl2(response, {_record_id('response')}, NULL)",
        "WARC-Profile": "nvl2(response, 'http://netpreserve.org/warc/1.1/revisit/identical-payload-digest', NULL)",
        "Content-Type": "'application/http; msgtype=response'",
        "Page-ID": "string(page_id)",
        "Refers-To-Page-ID": "string(response)",
        "Refers-To-Length": "nvl2(response, string(length(body)), NULL)",
    }
    return with_response.withColumn(
        "response", F.expr("nullif(response, page_id)")
    ).selectExpr(
        f"{_record_id('page_id')} AS record_id",
        "nvl2(response, 'revisit', 'response') AS record_type",
        "map("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ") AS fields",
        f"X'{_HTTP_HEAD.hex()}' AS http_head",
        "payload_sha1",
        "nvl2(response, X'', body) AS payload",
    )


def extract_page_captures(chunks: DataFrame) -> DataFrame:
    """Return one row per archived page, taken from the last chunk of its record.

    For a response, ``payload_bytes`` and ``payload_digest`` describe the data actually read, and ``intact``
    indicates whether the digest matches the header. For a revisit, they describe the payload it ``refers_to``.
    """
    is_revisit = "record_type = 'revisit'"
    return chunks.where(
        "is_last AND record_type IN ('response', 'revisit')"
    ).selectExpr(
        "bigint(fields['Page-ID']) AS page_id",
        f"if({is_revisit}, bigint(fields['Refers-To-Length']), payload_bytes) AS payload_bytes",
        f"if({is_revisit}, payload_sha1, running_sha1) AS payload_digest",
        "record_type",
        "bigint(fields['Refers-To-Page-ID']) AS refers_to",
        "chunk_no + 1 AS n_chunks",
        f"{is_revisit} OR running_sha1 = payload_sha1 AS intact",
    )
