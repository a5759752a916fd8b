"""Read and write CSV, text and Parquet files. The compression codec is inferred from the file extension on read."""

import json
import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from faultcast import storage
from faultcast.functions.sql import quoted
from faultcast.operators.joins import Lookup
from faultcast.operators.ordering import with_row_number
from faultcast.sources.csv_records import read_csv_records, has_quoted_breaks
from faultcast.sources.versions import Versions

_CSV_OPTIONS = {"escape": '"', "timeZone": "UTC"}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# An unquoted empty field is always null. Setting nullValue to an unused sentinel preserves "" as an empty string.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\0null\0"}

# Extensions of non-splittable compression codecs, and their typical compression ratio.
_UNSPLITTABLE = (".gz", ".deflate", ".lz4", ".snappy", ".zst")
_COMPRESSION_RATIO = 8
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# The last file written to a table. It stores the schema, custom metadata and, for CSV, whether any value
# contains a line break.
_MARKER_FILE = "_FAULTCAST"
# Expected entries in a table directory: data files, partitions, markers and checksums.
_TABLE_ENTRY = re.compile(r"part-.+|\w+=.+|_.+|\..+\.crc")
# The metadata log in which Spark's streaming file sink records committed files.
_STREAM_LOG = "_spark_metadata"


def is_parquet(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".parquet")


def _list_entry_names(spark: SparkSession, path: str) -> set[str]:
    return {entry.rpartition("/")[2] for entry in storage.entries(spark, path)} - {
        "_temporary"
    }


def _is_replaceable(spark: SparkSession, path: str) -> bool:
    """Return whether the path is unused or contains only partial or complete :func:`write_table` output."""
    if storage.is_file(spark, path) or _STREAM_LOG in (
        names := _list_entry_names(spark, path)
    ):
        return False
    return not names or (
        _MARKER_FILE in names and all(map(_TABLE_ENTRY.fullmatch, names))
    )


def _write_csv(rows: DataFrame, path: str, options: Mapping[str, str | int]) -> bool:
    """Write CSV with a header and return whether any value or column name contains a line break."""
    line_break_checks = [
        rf"{quoted(name)} RLIKE '[\r\n]'"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]

    def write(observed_df: DataFrame) -> None:
        observed_df.write.options(**_CSV_WRITE_OPTIONS | options).csv(path)

    _, (has_line_breaks,) = storage.store_with_metrics(
        rows, f"any({' OR '.join(['false', *line_break_checks])})", store=write
    )
    return bool(has_line_breaks) or any(
        re.search(r"[\r\n]", name) for name in rows.columns
    )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    notes: Mapping | None = None,
    **options: str | int,
) -> None:
    """Overwrite the table at ``path``, as Parquet if it ends in ``.parquet`` and otherwise as CSV with a header.

    The write is staged and published only once complete, so a failure leaves the existing table intact and ``rows``
    may be read from it. The old table is retained as a version; see :class:`faultcast.sources.versions.Versions`.
    Raises ``FileExistsError`` if the path holds a file, another program's table or any other content.

    ``notes`` is JSON-serializable metadata needed to interpret the rows. It is published and rolled back
    together with the data; see :func:`read_table_metadata`.

    Only Parquet is partitioned, and CSV stores arrays as JSON strings. ``options`` are passed to Spark's writer.
    """
    spark = rows.sparkSession
    versions = Versions.of(rows.sparkSession, path)
    if not _is_replaceable(spark, path):
        raise FileExistsError(
            f"{path} holds something other than a table of this library and will not be replaced"
        )
    with storage.staging_folder(spark, versions.folder) as staging_dir:
        marker = {"notes": dict(notes or {})}
        if is_parquet(path):
            rows.write.options(**options).parquet(
                staging_dir, partitionBy=list(partition_by) or None
            )
            if partition_by and not any(
                "=" in entry.rpartition("/")[2]
                for entry in storage.entries(spark, staging_dir)
            ):
                # An empty partitioned write produces no data files, so add one for other readers to infer the schema.
                rows.limit(0).write.parquet(staging_dir, "append")
        else:
            json_columns = {
                name: F.to_json(quoted(name))
                for name, dtype in rows.dtypes
                if dtype.startswith("array")
            }
            rows = rows.withColumns(json_columns)
            marker["line_breaks"] = _write_csv(rows, staging_dir, options)
        storage.write_json(
            spark,
            f"{staging_dir}/{_MARKER_FILE}",
            marker | {"schema": rows.schema.jsonValue()},
        )
        versions.publish(staging_dir)


def declare_stream_table(stream_df: DataFrame, path: str) -> None:
    """Create a Parquet table for a streaming file sink if it does not exist. Raise if the path has other content.

    The table is readable before its first row arrives, and batch jobs cannot overwrite it or its partitions.
    """
    spark = stream_df.sparkSession
    versions = Versions.of(stream_df.sparkSession, path)
    if {_MARKER_FILE, _STREAM_LOG} <= (names := _list_entry_names(spark, path)):
        return
    if names or versions.is_interrupted():
        raise FileExistsError(
            f"{path} holds something other than a stream's table and will not be appended to"
        )
    with storage.staging_folder(spark, versions.folder) as staging_dir:
        storage.make_folder(spark, f"{staging_dir}/{_STREAM_LOG}")
        storage.write_json(
            spark,
            f"{staging_dir}/{_MARKER_FILE}",
            {"schema": stream_df.schema.jsonValue()},
        )
        versions.publish(staging_dir)


def overwrite_day_partitions(
    rows: DataFrame,
    path: str,
    date_col: str,
    days: Sequence[date | str],
    **options: str | int,
) -> None:
    """Overwrite the given ``days`` of a Parquet table that :func:`write_table` partitioned by ``date_col``.

    Rows for other days are ignored, and a day without rows becomes an empty partition. All partitions are staged
    and then published one by one, so after a failure each is either entirely old or entirely new.
    """
    spark = rows.sparkSession
    versions = Versions.of(rows.sparkSession, path)
    versions.settle()
    if not (stored_schema := _read_marker(spark, path).get("schema")):
        raise FileNotFoundError(
            f"{path} holds no table of this library to replace days in"
        )
    if storage.exists(spark, f"{path}/{_STREAM_LOG}"):
        raise FileExistsError(
            f"{path} is filled by a stream, and its days will not be replaced"
        )
    if dict(rows.dtypes) != {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(stored_schema)
    }:
        raise ValueError(
            f"the new days have other columns than the rest of {path}: write the whole table anew"
        )
    with storage.staging_folder(spark, versions.folder) as staging_dir:
        rows.filter(F.col(date_col).isin(*days)).write.partitionBy(date_col).options(
            **options
        ).parquet(staging_dir)
        for partition in (f"{date_col}={day}" for day in sorted(set(days))):
            if not storage.exists(spark, f"{staging_dir}/{partition}"):
                rows.drop(date_col).limit(0).write.parquet(f"{staging_dir}/{partition}")
            versions.of_part(partition).publish(f"{staging_dir}/{partition}")
    spark.catalog.refreshByPath(path)


def _read_marker(spark: SparkSession, path: str) -> dict:
    marker_path = f"{path}/{_MARKER_FILE}"
    return (
        json.loads(storage.read_bytes(spark, marker_path) or "{}")
        if storage.is_file(spark, marker_path)
        else {}
    )


def read_table_metadata(spark: SparkSession, path: str) -> dict:
    """Return the table's ``notes`` metadata, or an empty dict if it is missing or was written by another program."""
    return _read_marker(spark, Versions.of(spark, path).current()).get("notes", {})


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    back: int = 0,
) -> DataFrame:
    """Read the current table, or the version from ``back`` writes ago, inferring the format from its extension.

    Tables written by :func:`write_table` store their schema. Other CSV needs an extra scan for schema inference.
    """
    versions = Versions.of(spark, path)
    if back > len(previous_versions := versions.earlier() if back else []):
        raise FileNotFoundError(
            f"{path} has only {len(previous_versions)} earlier versions"
        )
    version_path = previous_versions[-back] if back else versions.current()
    marker = _read_marker(spark, version_path)
    if schema is None and marker:
        schema = StructType.fromJson(marker["schema"])
    if not is_parquet(path):
        return _read_csv(
            spark,
            version_path,
            schema,
            header=True,
            multiline=marker.get("line_breaks", True),
        )
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(version_path)
    for partition, backup_path in (
        {} if back else versions.interrupted_parts()
    ).items():
        df = df.unionByName(
            reader.option("basePath", backup_path.removesuffix(partition)).parquet(
                backup_path
            )
        )
    return df


def _has_large_compressed_files(files_df: DataFrame) -> bool:
    """Return whether the listing uses non-splittable compression and has a file too large for a single task."""
    if not any(file.endswith(_UNSPLITTABLE) for file in files_df.inputFiles()):
        return False
    max_partition_bytes = (
        files_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )
    return not files_df.filter(
        F.col("length") > max_partition_bytes // _COMPRESSION_RATIO
    ).isEmpty()


def _infer_schema(records_df: DataFrame, column_names: Sequence[str]) -> StructType:
    spark = records_df.sparkSession
    string_ds = getattr(records_df.select("record")._jdf, "as")(
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    inferred_df = DataFrame(
        spark.read.options(
            **_CSV_READ_OPTIONS, inferSchema=True, lineSep="\0"
        )._jreader.csv(string_ds),
        spark,
    )
    data_types = [field.dataType for field in inferred_df.schema] + [
        StringType()
    ] * len(column_names)
    return StructType(list(map(StructField, column_names, data_types)))


def _drop_headers(records_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Filter out header records. The query fails at execution if a file's header does not match ``column_names``."""
    actual = F.from_csv(
        "record",
        ", ".join(f"c{i} string" for i in range(len(column_names) + 1)),
        _CSV_READ_OPTIONS,
    )
    expected = F.struct(
        *[F.lit(name).alias(f"c{i}") for i, name in enumerate(column_names)]
    )
    is_mismatch = F.lower(F.to_json(actual)) != F.lower(F.to_json(expected))
    header_error = F.raise_error(
        F.concat(F.lit("CSV header does not conform to the schema: "), "file")
    )
    return records_df.filter(
        F.when(F.col("row_no").isNotNull(), True)
        .when(is_mismatch, header_error)
        .otherwise(False)
    )


def _partition_values(
    spark: SparkSession, paths: str | list[str], fields: Sequence[StructField]
) -> Lookup:
    """Build a lookup from ``file`` to a ``folders`` struct of partition values. File size is a proxy for row count."""
    files_df = (
        spark.read.format("binaryFile")
        .schema(StructType([*StructType.fromDDL(_BINARY_FILE_SCHEMA), *fields]))
        .load(paths)
    )
    struct_expr = (
        f"struct({', '.join(quoted(field.name) for field in fields)}) AS folders"
    )
    return Lookup.of(
        files_df.selectExpr(
            "_metadata.file_path AS file", struct_expr, "length AS n_rows"
        ),
        ["file"],
    )


def _read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str | None,
    header: bool,
    multiline: bool,
    number_as: str | None = None,
) -> DataFrame:
    """Parse CSV with parallelism that scales with input size, using Spark's reader when it can split the files.

    In either case, Hive-style partition directories such as ``site=west`` become columns.
    """
    files_df = spark.read.format("binaryFile").load(paths)
    partition_cols = files_df.columns[files_df.columns.index("content") + 1 :]
    reader = spark.read.options(**_CSV_READ_OPTIONS, header=header, enforceSchema=False)
    if not (
        _has_large_compressed_files(files_df)
        or multiline
        and has_quoted_breaks(spark, paths)
    ):
        df = reader.csv(paths, schema, inferSchema=schema is None)
        return with_file_order(df, number_as) if number_as else df
    full_schema = reader.csv(paths, schema, multiLine=multiline).schema
    data_schema = StructType(
        [field for field in full_schema if field.name not in partition_cols]
    )
    if schema is None and partition_cols:
        # A partition column may also appear in the data files, in which case the partition value takes precedence.
        data_schema = reader.csv(
            paths, multiLine=multiline, recursiveFileLookup=True
        ).schema
    records_df = _drop_headers(
        read_csv_records(spark, paths, header, multiline), data_schema.names
    )
    data_schema = (
        _infer_schema(records_df, data_schema.names) if schema is None else data_schema
    )
    if partition_cols:
        records_df = _partition_values(
            spark, paths, [full_schema[name] for name in partition_cols]
        ).matched(records_df)
    parsed_df = records_df.select(
        "*",
        F.explode(
            F.array(F.from_csv("record", data_schema.toDDL(), _CSV_READ_OPTIONS))
        ).alias("values"),
    )
    columns = [
        parsed_df["folders" if name in partition_cols else "values"][name].alias(name)
        for name in full_schema.names
    ]
    return (
        parsed_df.select(*columns, F.col("row_no").alias(number_as))
        if number_as
        else parsed_df.select(*columns)
    )


def read_raw_csv(
    spark: SparkSession,
    path: str | list[str],
    column_names: Sequence[str] | None = None,
    multiline: bool = False,
    number_as: str | None = None,
) -> DataFrame:
    """Read CSV with every column as a string, so that a malformed value affects only its own field.

    Column names come from the header, which must match across files; pass ``column_names`` for headerless files.
    ``multiline`` allows line breaks inside quotes, at the cost of an extra scan to detect them. If the input has
    no ``number_as`` column, it is added as a 1-based row number ordered by file name and position in the file.
    """
    names = (
        column_names
        or spark.read.options(**_CSV_READ_OPTIONS)
        .csv(path, header=True, multiLine=multiline)
        .columns
    )
    schema = StructType([StructField(name, StringType()) for name in names])
    return _read_csv(
        spark,
        path,
        schema,
        not column_names,
        multiline,
        None if number_as in names else number_as,
    )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files into a single ``raw_line`` column."""
    return spark.read.schema("raw_line string").text(path)


def with_file_order(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file name and position regardless of input splits."""
    sort_keys = {
        "_file": "_metadata.file_path",
        "_split": "_metadata.file_block_start",
        "_step": "monotonically_increasing_id()",
    }
    keyed_df = storage.materialize(
        rows.selectExpr(
            "*", *[f"{expr} AS {alias}" for alias, expr in sort_keys.items()]
        )
    )
    return with_row_number(keyed_df, list(sort_keys), output_col).drop(*sort_keys)
