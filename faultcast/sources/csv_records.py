"""Split CSV files into records in parallel, where Spark's reader would use a single task per file.

Spark cannot split compressed files, or files with quoted newlines, where whether a line starts a record depends
on all preceding quotes. Here the reading task packs lines into *chunks* and speculatively scans each chunk for
record boundaries twice: once assuming it starts outside quotes and once assuming it starts inside. A running
count of unclosed quotes then selects the correct scan. That count uses one small summary row per chunk, and only
records that span chunk boundaries are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultcast.functions.sql import aggregate
from faultcast.operators.joins import Lookup
from faultcast.operators.ordering import with_running_aggregates
from faultcast.storage import store_with_metrics, spool

_CHUNK_BYTES = 1 << 20
_PLACE = ["file", "split", "number"]
_READING = (
    "struct<starts: array<int>, ends: array<int>, n_begun: int, ends_open: boolean>"
)
_CHUNKS = f"file string, split bigint, number bigint, content binary, outside {_READING}, inside {_READING}"


def _unclosed_quote_pattern(quantifier: str) -> str:
    """Build a regex for a line whose last field has an unclosed quote, using ``quantifier`` for zero or more.

    A quote starts a quoted field only as the field's first character. Elsewhere it is literal, as in ``19" rack``.
    """
    quoted_prefix = f'"[^"]{quantifier}(?:""[^"]{quantifier}){quantifier}'
    unquoted = f'[^",][^,]{quantifier}'
    return rf'\A(?:(?:{quoted_prefix}"(?:{unquoted})?|{unquoted})?,){quantifier}{quoted_prefix}\z'


def has_quoted_breaks(spark: SparkSession, paths: str | list[str]) -> bool:
    """Return whether any quoted field in the files spans multiple lines."""
    line = F.col("value")
    return (
        not spark.read.text(paths)
        .where(line.contains('"') & line.rlike(_unclosed_quote_pattern("*+")))
        .isEmpty()
    )


def _scan_record_boundaries(content: np.ndarray, quoted_breaks: bool) -> Iterator[dict]:
    """Yield a chunk's record boundaries, first assuming it starts outside quotes, then assuming it starts inside."""
    offsets = np.append(
        0, np.flatnonzero((content == ord("\n")) | (content == ord("\r"))) + 1
    ).astype(np.int32)
    lines = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )

    def match_regex(texts: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)

    is_blank = match_regex(lines, r"\A[\x00- ]*\z")
    opens_quote = stays_open = np.zeros(len(lines), bool)
    if quoted_breaks:
        quote_prefixed = pc.binary_join_element_wise(b'"', lines, b"")
        opens_quote, stays_open = (
            match_regex(texts, _unclosed_quote_pattern("*"))
            for texts in (lines, quote_prefixed)
        )
    # Each line preserves the quote state, toggles it, or resets it to a fixed value. Only toggles since a reset matter.
    toggle_count = np.cumsum(opens_quote & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_open, np.arange(len(lines)), -1)
    )
    for begins_open in (False, True):
        open_after = (
            np.append(opens_quote + toggle_count, begins_open)[last_reset]
            + toggle_count
        ) % 2 == 1
        open_before = np.append(begins_open, open_after[:-1])
        starts_record = ~open_before & ~is_blank
        ends_record = ~open_after & (open_before | ~is_blank)
        yield {
            "starts": np.concatenate(
                [offsets[: int(begins_open)], offsets[:-1][starts_record]]
            ),
            "ends": np.concatenate(
                [
                    offsets[1:][ends_record] - 1,
                    offsets[len(offsets) - int(open_after[-1]) :],
                ]
            ),
            "n_begun": int(starts_record.sum()),
            "ends_open": bool(open_after[-1]),
        }


def _pack_chunks(
    schema: pa.Schema, quoted_breaks: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive lines from the same file split into chunks, yielding one row per chunk."""
    chunk_no = 0
    for batch in filter(len, batches):
        _, offsets, content = pc.binary_join_element_wise(
            batch["line"], b"", b"\n"
        ).buffers()
        offsets = np.frombuffer(offsets, np.int32, len(batch) + 1)
        content = np.frombuffer(content, np.uint8)
        group_keys = [
            pc.dictionary_encode(batch["file"]).indices,
            batch["split"],
            offsets[:-1] // _CHUNK_BYTES,
        ]
        boundaries = np.flatnonzero(np.diff(np.vstack(group_keys)).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            chunk = content[offsets[start] : offsets[end]]
            chunk_no = chunk_no + 1
            chunk_key = (
                batch["file"][start].as_py(),
                batch["split"][start].as_py(),
                chunk_no,
            )
            row = dict(
                zip(
                    schema.names,
                    [
                        *chunk_key,
                        chunk.tobytes(),
                        *_scan_record_boundaries(chunk, quoted_breaks),
                    ],
                    strict=True,
                )
            )
            yield pa.RecordBatch.from_pylist([row], schema)


def _compute_chunk_states(chunks_df: DataFrame, header: bool) -> Lookup:
    """Compute each chunk's quote state and cumulative record starts, per file (``in_file``) and overall (``row_no``)."""
    over_file = "OVER (PARTITION BY file ORDER BY split, number)"
    transitions_df = chunks_df.selectExpr(
        *_PLACE,
        "outside.ends_open AS opens",
        "inside.ends_open AS stays_open",
        "array(outside.n_begun, inside.n_begun) AS counts",
    ).selectExpr("*", f"sum(int(opens AND NOT stays_open)) {over_file} AS flips")
    last_reset = (
        f"last(if(opens = stays_open, int(opens) + flips, NULL), true) {over_file}"
    )
    states_df = (
        transitions_df.selectExpr(
            "*", f"(coalesce({last_reset}, 0) + flips) % 2 = 1 AS ends_open"
        )
        .selectExpr(
            "*",
            f"lag(ends_open, 1, false) {over_file} AS begins_open",
            f"lead(number) {over_file} AS next",
        )
        .selectExpr(
            "*",
            "counts[int(begins_open)] AS n_begun",
            f"sum(counts[int(begins_open)]) {over_file} AS in_file",
        )
    )
    states_df, (n_chunks, truncated_file) = store_with_metrics(
        states_df, "count(*)", "min(if(ends_open AND next IS NULL, file, NULL))"
    )
    if truncated_file:
        raise ValueError(f"{truncated_file} ends inside a quoted value")
    n_data_records = F.expr(
        f"n_begun - int({header} AND n_begun > 0 AND n_begun = in_file)"
    )
    numbered_df = with_running_aggregates(
        states_df, [], _PLACE, {"row_no": n_data_records}, n_rows=n_chunks
    )
    lookup_df = numbered_df.selectExpr(
        *_PLACE, "begins_open", "ends_open", "in_file", "row_no", "1 AS n_rows"
    )
    return Lookup(lookup_df, _PLACE, (n_chunks, n_chunks, 1))


def read_csv_records(
    spark: SparkSession, paths: str | list[str], header: bool, quoted_breaks: bool
) -> DataFrame:
    """Read each CSV row as an unparsed ``record``, with a 1-based ``row_no`` ordered by file name and position.

    If ``header`` is set, each file's first record has a null ``row_no``. Blank lines are skipped. Without
    ``quoted_breaks``, each line is a record; with it, a file that ends inside a quoted field raises ``ValueError``.
    """
    lines_df = spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "binary(value) AS line",
    )
    schema = StructType.fromDDL(_CHUNKS)
    packed_df = lines_df.mapInArrow(
        partial(_pack_chunks, to_arrow_schema(schema), quoted_breaks), schema
    )
    # Write one row group per chunk so that many tasks can read the data a single task decompressed.
    chunks_df = spool(
        packed_df,
        **{"parquet.block.row.count.limit": 1, "parquet.enable.dictionary": False},
    )
    resolved_df = (
        _compute_chunk_states(chunks_df, header)
        .matched(chunks_df)
        .selectExpr("*", "if(begins_open, inside, outside) AS cut")
    )

    def extract_records(df: DataFrame, indices_expr: str) -> DataFrame:
        n_following = "size(cut.starts) - 1 - i"
        return df.selectExpr("*", f"explode({indices_expr}) AS i").selectExpr(
            *_PLACE,
            f"if({header} AND in_file = 1 + {n_following}, NULL, row_no - ({n_following})) AS row_no",
            "string(substring(content, cut.starts[i] + 1, cut.ends[i] - cut.starts[i])) AS record",
        )

    first = "int(begins_open)"
    last = "size(cut.starts) - 1 - int(ends_open)"
    complete_df = extract_records(
        resolved_df, f"if({first} <= {last}, sequence({first}, {last}), array())"
    )
    fragment_indices = "array_distinct(array_compact(array(if(begins_open, 0, NULL), if(ends_open, size(cut.starts) - 1, NULL))))"
    sorted_fragments = "sort_array(collect_list(struct(split, number, record))).record"
    fragments_df = extract_records(
        resolved_df.where("begins_open OR ends_open"), fragment_indices
    )
    reassembled_df = aggregate(
        fragments_df,
        ["file", "row_no"],
        {"record": f"array_join({sorted_fragments}, '')"},
    )
    return complete_df.select(reassembled_df.columns).union(reassembled_df)
