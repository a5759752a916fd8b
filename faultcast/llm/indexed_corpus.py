"""A corpus stored as shards of token ids and inverted indexes, and exact BM25 search over all of them.

Shards are written once and never shuffled: each task takes a block of seeds and reads the shards sequentially from
shared storage. Spark shuffles only one narrow row per document, which holds its location within a shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate
from faultcast.llm.batches import (
    lengths_to_offsets,
    map_batches,
    plain_text,
    concat_ranges,
    slice_by_bytes,
    count_values,
)
from faultcast.llm.bm25 import CorpusStatistics, InvertedIndex, QueryBlock, ShardIndex
from faultcast.llm.shared_files import read_parquet_batches, read_parquet_row_group
from faultcast.llm.tokens import ByteLevelBpe
from faultcast.llm.words import mix64
from faultcast.operators.ordering import with_running_aggregates
from faultcast.session import shuffle_partitions
from faultcast.storage import qualify_path, new_work_folder

# Weights are quantized to multiples of 1 / WEIGHT_STEPS, so their sums do not depend on summation order.
WEIGHT_STEPS = 1024
SHARD = ["file", "group"]

_SHARDS = (
    "documents array<struct<doc_id: long, content: long, doc_tokens: long, topic: long, n_terms: long>>, ids binary, "
    "terms binary, sizes binary, texts binary, weights binary"
)
_INDEX = {"terms": "<u8", "sizes": "<i2", "texts": "<i2", "weights": "<u2"}
_SHARD_ROWS = 1 << 11
_LAYOUT = {
    "compression": "zstd",
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary": False,
}
# Target number of postings and hits per block, and a per-document overhead that caps the documents in a block.
_BLOCK_LOAD, _ROW_LOAD = 1 << 22, 1024


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition into shards of about ``size`` bytes of text and at most ``_SHARD_ROWS`` rows."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        chunks = [rows[row_slice] for row_slice in slice_by_bytes(rows["text"], size)]
        shards = [
            chunk.slice(start, _SHARD_ROWS)
            for chunk in chunks
            for start in range(0, len(chunk), _SHARD_ROWS)
        ]
        yield from shards[:-1]
        remainder = shards[-1:]
    yield from remainder


def _encode_byte_planes(ids: np.ndarray) -> bytes:
    """Encode token ids as byte planes, lowest first. This compresses well because the high bytes are mostly zero."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def read_shard_tokens(file: str, row_group: int) -> tuple[pa.StructArray, np.ndarray]:
    """Read a shard's document metadata and concatenated token ids."""
    documents, planes = (
        column[0]
        for column in read_parquet_row_group(
            file, row_group, ["documents", "ids"]
        ).columns
    )
    return (
        documents.values,
        np.frombuffer(planes.as_buffer(), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<u4")
        .ravel(),
    )


@dataclass(frozen=True)
class _Indexer:
    tokenizer: ByteLevelBpe
    statistics: CorpusStatistics
    end_id: int
    shard_bytes: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for shard in _split_into_shards(batches, self.shard_bytes):
            encode, texts = (
                encode or self.tokenizer.encoder(),
                shard["text"].to_pylist(),
            )
            ids = {
                text: np.append(encode(text), np.uint32(self.end_id))
                for text in set(texts)
            }
            index = ShardIndex(shard["text"], self.statistics)
            index.weights = np.rint(index.weights * WEIGHT_STEPS)
            documents = pa.record_batch(
                {
                    "doc_id": shard["doc_id"],
                    "content": shard["content"],
                    "doc_tokens": [len(ids[text]) for text in texts],
                    "topic": index.topics.view(np.int64),
                    "n_terms": np.bincount(index.texts, minlength=len(texts)),
                }
            )
            yield pa.record_batch(
                {
                    "documents": pa.ListArray.from_arrays(
                        [0, len(texts)], documents.to_struct_array()
                    )
                }
                | {
                    "ids": [
                        _encode_byte_planes(
                            np.concatenate([ids[text] for text in texts])
                        )
                    ]
                }
                | {
                    name: [getattr(index, name).astype(dtype).tobytes()]
                    for name, dtype in _INDEX.items()
                }
            )


def _read_shard_index(file: str, row_group: int) -> InvertedIndex:
    table = read_parquet_row_group(file, row_group, _INDEX)
    arrays = (
        np.frombuffer(table[name][0].as_buffer(), dtype)
        for name, dtype in _INDEX.items()
    )
    return InvertedIndex(*arrays, _SHARD_ROWS)


def build_block_index(documents: pa.Table) -> InvertedIndex:
    """Build one inverted index for a block of documents from any shards, numbered by position in the block."""
    numbered = documents.append_column("place", [np.arange(len(documents))]).sort_by(
        "row"
    )
    postings = []
    for shard in (
        numbered.group_by(SHARD, use_threads=False)
        .aggregate([("row", "list"), ("place", "list")])
        .to_pylist()
    ):
        index = _read_shard_index(shard["file"], shard["group"]).only(shard["row_list"])
        positions = np.array(shard["place_list"], np.int16)
        postings.append(
            (np.repeat(index.terms, index.sizes), positions[index.texts], index.weights)
        )
    terms, doc_indices, weights = map(np.concatenate, zip(*postings, strict=True))
    order = np.argsort(terms)
    return InvertedIndex(
        *count_values(terms), doc_indices[order], weights[order], len(documents)
    )


def group_into_blocks(
    documents: DataFrame, n_rows: int, extra_load: int = 0
) -> GroupedData:
    """Group documents into blocks small enough for one task to index, clustered by topic and size."""
    load = {"_through": F.col("n_terms") + (_ROW_LOAD + extra_load)}
    cumulative_df = with_running_aggregates(
        documents,
        [],
        ["topic", "n_terms", "content", "key"],
        load,
        n_rows=n_rows,
        slab_rows=_SHARD_ROWS,
    )
    n_tasks = shuffle_partitions(documents.sparkSession)
    blocks = cumulative_df.selectExpr(
        "* EXCEPT (_through)", f"_through div {_BLOCK_LOAD} AS block"
    )
    partitioned_df = blocks.withColumn(
        "task", F.expr(f"int(block % {n_tasks})")
    ).repartitionById(n_tasks, "task")
    return partitioned_df.groupBy("task", "block")


class _TopKHits:
    """Track the top ``depth`` documents for each seed in a block. ``floors`` holds each seed's score threshold.

    A hit is stored as a document key and a packed integer that sorts by seed and then by descending score.
    """

    def __init__(self, seed_keys: np.ndarray, depth: int):
        self._salts = mix64(seed_keys.view(np.uint64))
        self._depth = depth
        self._orders = [np.empty(0, np.int64)]
        self._keys = [np.empty(0, np.int64)]
        self._room = len(seed_keys) * depth
        self.floors = np.ones(len(seed_keys), np.float32)

    @staticmethod
    def _scores(sort_keys: np.ndarray) -> np.ndarray:
        return (~sort_keys.astype(np.uint32)).view(np.float32)

    def add(self, scores: np.ndarray, doc_keys: np.ndarray) -> None:
        """Add candidate documents. ``scores`` has one row per document and one column per seed."""
        if np.count_nonzero(meets_threshold := scores >= self.floors) > self._room:
            np.maximum(
                self.floors,
                np.partition(scores.T.copy(), -self._depth)[:, -self._depth],
                out=self.floors,
            )
            meets_threshold = scores >= self.floors
        rows, seed_indices = np.divmod(
            np.flatnonzero(meets_threshold), len(self.floors)
        )
        self._orders.append(
            seed_indices << 32 | ~scores[rows, seed_indices].view(np.uint32)
        )
        self._keys.append(doc_keys[rows])
        if sum(map(len, self._keys)) > 1.5 * self._room:
            self._raise_floors()
            if len(self._keys[0]) > 1.25 * self._room:
                self.ranked()

    def _raise_floors(self) -> None:
        """Raise each seed's threshold to its ``depth``-th best score and drop hits below it, keeping ties."""
        sort_keys = np.concatenate(self._orders)
        doc_keys = np.concatenate(self._keys)
        counts = np.bincount(sort_keys >> 32, minlength=len(self.floors))
        is_full = counts >= self._depth
        self.floors[is_full] = self._scores(
            np.sort(sort_keys)[
                lengths_to_offsets(counts)[:-1][is_full] + self._depth - 1
            ]
        )
        meets_threshold = self._scores(sort_keys) >= self.floors[sort_keys >> 32]
        self._orders, self._keys = [sort_keys[meets_threshold]], [
            doc_keys[meets_threshold]
        ]

    def ranked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Truncate to ``depth`` hits per seed and return their seed indices, keys, per-seed ranks and scores."""
        self._raise_floors()
        (sort_keys,), (doc_keys,) = self._orders, self._keys
        # Salt the tie-breaker per seed so that seeds do not all pick the same document among many duplicates.
        tie_order = np.argsort(
            mix64(self._salts[sort_keys >> 32] + doc_keys.view(np.uint64))
        )
        ranks = concat_ranges(0, np.bincount(sort_keys >> 32))
        top_indices = tie_order[np.argsort(sort_keys[tie_order], kind="stable")][
            ranks < self._depth
        ]
        sort_keys = sort_keys[top_indices]
        doc_keys = doc_keys[top_indices]
        self._orders, self._keys = [sort_keys], [doc_keys]
        return (
            sort_keys >> 32,
            doc_keys,
            ranks[ranks < self._depth],
            self._scores(sort_keys),
        )


def _search_shards(seeds: pa.Table, manifest_path: str, depth: int) -> pa.Table:
    """Query every shard with a block of seeds. Duplicate seed texts and candidate texts are scored once."""
    seed_keys = seeds["key"].to_numpy()
    query_hashes, query_rows, seed_to_query = np.unique(
        seeds["content"], return_index=True, return_inverse=True
    )
    queries = QueryBlock(build_block_index(seeds.take(query_rows)))
    top_hits = _TopKHits(seed_keys, depth)
    for shards in read_parquet_batches(manifest_path, n_rows=64):
        for file, row_group, members in zip(*shards.columns, strict=True):
            rows, doc_keys, doc_hashes = (
                field.to_numpy() for field in members.values.flatten()
            )
            text_hashes, first_indices, doc_to_text = np.unique(
                doc_hashes, return_index=True, return_inverse=True
            )
            index = _read_shard_index(file.as_py(), row_group.as_py())
            # Duplicate seeds get identical scores, so they share the same threshold.
            matched, scores = queries.reaching(
                index, rows[first_indices], top_hits.floors[query_rows]
            )
            if len(matched):
                scores[
                    np.intersect1d(
                        text_hashes[matched],
                        query_hashes,
                        assume_unique=True,
                        return_indices=True,
                    )[1:]
                ] = 0
                is_match = np.isin(doc_to_text, matched)
                top_hits.add(
                    scores[matched.searchsorted(doc_to_text[is_match])].take(
                        seed_to_query, axis=1
                    ),
                    doc_keys[is_match],
                )
    seed_indices, hit_keys, ranks, scores = top_hits.ranked()
    relevance = scores.astype(float) / WEIGHT_STEPS
    return pa.table(
        {
            "seed": seed_keys[seed_indices],
            "key": hit_keys,
            "place": ranks,
            "relevance": relevance,
        }
    )


def search(
    seeds: DataFrame, candidates: DataFrame, depth: int, n_seeds: int
) -> DataFrame:
    """Return the top ``depth`` candidates by BM25 score for each seed, using all its terms as the query.

    Both inputs are rows of :attr:`IndexedCorpus.documents` with a unique ``key``; ``n_seeds`` is the approximate
    seed count. The result has the ``seed``, the hit's ``key``, its 0-based rank as ``place`` and its ``relevance``.
    Candidates with the same text as the seed or a zero score are excluded.
    """
    spark = seeds.sparkSession
    manifest_path = qualify_path(spark, new_work_folder(spark, "candidates"))
    aggregations = {"members": "sort_array(collect_list(struct(row, key, content)))"}
    aggregate(candidates, SHARD, aggregations).write.parquet(manifest_path)

    def search_block(block: pa.Table) -> pa.Table:
        return _search_shards(block, manifest_path, depth)

    blocks = group_into_blocks(seeds, n_seeds, extra_load=2 * depth)
    return blocks.applyInArrow(
        search_block, "seed long, key long, place long, relevance double"
    )


class IndexedCorpus:
    """Documents (``doc_id``, ``text``), tokenized and indexed once. Each shard is a single-row Parquet row group.

    ``documents`` has one narrow row per document: its shard and ``row``, its token count (``doc_tokens``), its text
    hash (``content``), its distinct term count (``n_terms``) and the hash of its most typical term (``topic``).
    """

    def __init__(
        self,
        documents: DataFrame,
        tokenizer: ByteLevelBpe,
        end_id: int,
        shard_bytes: int,
    ):
        spark = documents.sparkSession
        path = new_work_folder(documents.sparkSession, "index")
        texts_df = documents.select(F.col("doc_id").cast("long"), plain_text())
        indexer = _Indexer(
            tokenizer, CorpusStatistics.of(texts_df), end_id, shard_bytes
        )
        shards_df = map_batches(
            texts_df.withColumn("content", F.xxhash64("text")), indexer, _SHARDS
        )
        shards_df.write.options(**_LAYOUT).parquet(path)
        shard_exprs = "_metadata.file_path AS file", "_metadata.row_index AS group"
        exploded_df = (
            spark.read.schema(_SHARDS)
            .parquet(path)
            .selectExpr(*shard_exprs, "posexplode(documents) AS (row, entry)")
        )
        self.documents = exploded_df.select(*SHARD, "row", "entry.*")
