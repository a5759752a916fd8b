"""Pack documents into training sequences by lexical retrieval, so each context window holds related texts.

Long documents are first split into the full windows they fill on their own. The remainder of each document goes
into a table, the *pool*, which is packed in rounds:

1. The documents with the most terms become seeds. As neighbours, they would dominate every seed's ranking.
2. Each seed queries the BM25 index of every shard for its top unpacked neighbours in the whole corpus.
3. A document retrieved by several seeds is assigned to the one that ranks it highest.
4. Each seed fills its window greedily in rank order, and the last neighbour overflows. A seed that cannot fill its
   window places nothing, and retries a few times with the documents that other seeds did not use.

The rounds stop when few tokens remain or progress stalls, as when the texts are all duplicates or share no terms.
The rest is grouped into blocks by topic, and each block is packed greedily using its own index.

The search is exact and prunes by score bounds, but its cost is still quadratic in the corpus size.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate
from faultcast.llm.batches import lengths_to_offsets
from faultcast.llm.bm25 import InvertedIndex
from faultcast.llm.indexed_corpus import (
    SHARD,
    WEIGHT_STEPS,
    IndexedCorpus,
    group_into_blocks,
    build_block_index,
    search,
    read_shard_tokens,
)
from faultcast.llm.tokens import ByteLevelBpe
from faultcast.operators.ordering import with_row_number, with_running_aggregates
from faultcast.session import shuffle_partitions
from faultcast.storage import materialize, store_with_metrics

_PLACEMENT_FIELDS = (
    "start long, length long, sequence_id long, offset long, relevance double"
)
_PLACEMENT_SCHEMA = f"file string, group long, row int, {_PLACEMENT_FIELDS}"
_PIECE_SCHEMA = f"doc_id long, doc_tokens long, {_PLACEMENT_FIELDS}, ids binary"
# Seeds per round as a fraction of the windows left to fill, and search hits to retrieve per unpacked document.
_SEED_SHARE, _HITS_PER_DOCUMENT = 0.7, 40
# Assignment passes per round, and candidate seeds per document. Seeds left unfilled search again in the next round.
_TURNS, _CLAIMS = 3, 8
# Stop after a round that places less than this fraction of the remaining tokens.
_MIN_PROGRESS = 0.1


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    window: int
    offset: int
    relevance: float | None


def fill_windows(
    lengths: list[int], content_hashes: np.ndarray, index: InvertedIndex, capacity: int
) -> Iterator[Piece]:
    """Greedily pack an index's documents. Those with equal ``content_hashes`` share a window only as a last resort."""
    used_mask = np.zeros(len(lengths))
    n_unused, window, overflow = len(lengths), 0, None
    while n_unused or overflow:
        seed, start = overflow or (int(used_mask.argmax()), 0)
        n_unused -= overflow is None
        used_mask[seed], overflow = -np.inf, None
        for piece_start in range(start, lengths[seed], capacity):
            n_filled = min(lengths[seed] - piece_start, capacity)
            yield Piece(seed, piece_start, n_filled, window, 0, None)
            window += 1
        if n_filled == capacity:
            continue
        scores = index.scores(seed)
        masked_scores, last_doc = scores + used_mask, seed
        while n_filled < capacity and n_unused:
            np.minimum(
                masked_scores,
                -1,
                out=masked_scores,
                where=content_hashes == content_hashes[last_doc],
            )
            last_doc = int(masked_scores.argmax())
            masked_scores[last_doc] = used_mask[last_doc] = -np.inf
            n_unused -= 1
            length = min(lengths[last_doc], capacity - n_filled)
            yield Piece(last_doc, 0, length, window - 1, n_filled, scores[last_doc])
            n_filled += length
            overflow = (last_doc, length) if length < lengths[last_doc] else None


class _Pool(NamedTuple):
    """Documents with ``n_left`` unpacked tokens beginning at ``start``, always less than a full window."""

    rows: DataFrame
    n_documents: int
    n_tokens: int

    @classmethod
    def after(cls, allocations: DataFrame) -> tuple[DataFrame, "_Pool"]:
        """Materialize rows that each allocate ``length`` tokens, and return them with the remaining pool."""
        allocations, (n_documents, n_tokens) = store_with_metrics(
            allocations, "count_if(length < n_left)", "sum(n_left - length)"
        )
        remainder_columns = {
            "start": F.expr("start + length"),
            "n_left": F.expr("n_left - length"),
        }
        rows = allocations.withColumns(remainder_columns).select(
            *SHARD,
            "row",
            "key",
            "content",
            "topic",
            "n_terms",
            "is_seed",
            *remainder_columns,
        )
        return allocations, cls(rows.filter("n_left > 0"), n_documents, n_tokens or 0)


def _pack_single_document_windows(
    corpus: IndexedCorpus, capacity: int
) -> tuple[DataFrame, _Pool]:
    """Return the placements for windows filled by a single document, and the pool of remainders.

    A document's ``key`` is the id of the one window it may seed. The ids just before it are for its full windows.
    """
    documents, (n_rows,) = store_with_metrics(corpus.documents, "count(*)")
    sort_keys = ["doc_id", "content", *SHARD, "row"]
    n_full_windows = f"doc_tokens div {capacity}"
    keyed = with_running_aggregates(
        documents,
        [],
        sort_keys,
        {"key": F.expr(f"{n_full_windows} + 1")},
        n_rows=n_rows,
        slab_rows=10_000,
    )
    unpacked = keyed.selectExpr(
        "*",
        "0L AS start",
        "doc_tokens AS n_left",
        f"{n_full_windows} * {capacity} AS length",
    )
    allocations, pool = _Pool.after(unpacked.withColumn("is_seed", F.lit(False)))
    windows = allocations.filter("length > 0").selectExpr(
        "*", f"explode(sequence(0L, {n_full_windows} - 1)) AS i"
    )
    piece_exprs = (
        f"i * {capacity} AS start",
        f"{capacity}L AS length",
        f"key - {n_full_windows} + i AS sequence_id",
        "0L AS offset",
    )
    return (
        windows.selectExpr(*SHARD, "row", *piece_exprs, "double(NULL) AS relevance"),
        pool,
    )


def _assign_to_seeds(
    pool: _Pool, candidates: DataFrame, capacity: int
) -> tuple[DataFrame, _Pool]:
    """Assign each document to its best unfilled seed. Return the placements of full windows and the remaining pool."""
    active_candidates = candidates.join(
        pool.rows.filter("is_seed").selectExpr("key AS seed"), "seed", "semi"
    )
    best_candidates = aggregate(
        active_candidates,
        ["key"],
        {"claim": "min(struct(rank, seed, place, relevance))"},
    ).select("key", "claim.*")
    assigned = pool.rows.join(best_candidates, "key", "left").withColumn(
        "sequence_id", F.coalesce("seed", "key")
    )
    # The seed has a null `place`, so it sorts first. Only the first copy of a duplicated text is usable.
    partition_clause = "PARTITION BY sequence_id"
    running_frame = "ORDER BY place ROWS UNBOUNDED PRECEDING"
    usable_expr = f"if(count(*) OVER ({partition_clause}, content {running_frame}) = 1, n_left, 0) AS usable"
    is_full_expr = f"any(is_seed) OVER ({partition_clause}) AND sum(usable) OVER ({partition_clause}) >= {capacity} AS fills"
    allocations, pool = _Pool.after(
        assigned.repartition("sequence_id")
        .selectExpr("*", usable_expr)
        .selectExpr(
            "*",
            f"sum(usable) OVER ({partition_clause} {running_frame}) - usable AS offset",
            is_full_expr,
        )
        .withColumn(
            "length",
            F.expr(f"if(fills, greatest(least(usable, {capacity} - offset), 0), 0)"),
        )
    )
    placed = allocations.filter("length > 0").select(
        *SHARD, "row", "start", "length", "sequence_id", "offset", "relevance"
    )
    return placed, pool


def _run_packing_round(pool: _Pool, capacity: int) -> tuple[list[DataFrame], _Pool]:
    """Run one search and its assignment passes. Return the placements and the remaining pool."""
    n_seeds = math.ceil(_SEED_SHARE * pool.n_tokens / capacity)
    ranked = with_row_number(
        pool.rows.selectExpr("*", "-n_terms AS fewer"),
        ["fewer", "key"],
        "n",
        n_rows=pool.n_documents,
    )
    rows = materialize(
        ranked.withColumn("is_seed", F.col("n") <= n_seeds).drop("fewer", "n")
    )
    top_k = math.ceil(_HITS_PER_DOCUMENT * pool.n_documents / n_seeds)
    hits = search(rows.filter("is_seed"), rows.filter("NOT is_seed"), top_k, n_seeds)
    rank_expr = "row_number() OVER (PARTITION BY key ORDER BY place, xxhash64(seed, key)) AS rank"
    candidates = materialize(
        hits.selectExpr("*", rank_expr).filter(f"rank <= {_CLAIMS}")
    )
    placements, pool = [], pool._replace(rows=rows)
    for _ in range(_TURNS):
        placed, pool = _assign_to_seeds(pool, candidates, capacity)
        placements.append(placed)
    return placements, pool


def _pack_remaining_windows(pool: _Pool, capacity: int) -> DataFrame:
    """Pack the documents left after the retrieval rounds. The last window of each block may be partial."""

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("key")
        pieces = fill_windows(
            block["n_left"].to_pylist(),
            block["content"].to_numpy(),
            build_block_index(block),
            capacity,
        )
        document, start, length, window, offset, relevance = map(
            np.array, zip(*pieces, strict=True)
        )
        placed = block.take(document)
        return pa.table(
            {name: placed[name] for name in (*SHARD, "row")}
            | {"start": placed["start"].to_numpy() + start, "length": length}
            | {
                "sequence_id": placed["key"].to_numpy()[offset == 0][window],
                "offset": offset,
            }
            | {
                "relevance": pa.array(
                    relevance.astype(float) / WEIGHT_STEPS, mask=offset == 0
                )
            }
        )

    return group_into_blocks(pool.rows, pool.n_documents).applyInArrow(
        pack_block, _PLACEMENT_SCHEMA
    )


def _slice_pieces(placements: pa.Table) -> pa.Table:
    """Slice one shard's documents into pieces with their token ids."""
    documents, token_ids = read_shard_tokens(
        *[placements[name][0].as_py() for name in SHARD]
    )
    doc_lengths = documents.field("doc_tokens").to_numpy()
    row, start, length = (
        placements[name].to_numpy() for name in ("row", "start", "length")
    )
    piece_starts = lengths_to_offsets(doc_lengths)[row] + start
    return pa.table(
        {"doc_id": documents.field("doc_id").take(row), "doc_tokens": doc_lengths[row]}
        | {
            name: placements[name]
            for name in ("start", "length", "sequence_id", "offset", "relevance")
        }
        | {
            "ids": [
                token_ids[begin:end].tobytes()
                for begin, end in zip(piece_starts, piece_starts + length, strict=True)
            ]
        }
    )


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer: ByteLevelBpe,
    capacity: int,
    end_id: int,
    shard_bytes: int = 8 << 20,
    leftover_fraction: float = 1 / 16,
) -> DataFrame:
    """Pack ``documents`` (``doc_id``, ``text``), each followed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece: a slice of ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``
    and placed at ``offset`` in sequence ``sequence_id``. ``ids`` holds the token ids as little-endian uint32.
    ``relevance`` is the document's BM25 score for the window's seed, and null for the seed itself.
    ``shard_bytes`` is the amount of text per index; neither it nor the partitioning affects the result.
    Corpus-wide rounds run until at most ``leftover_fraction`` of all tokens is left, or progress stalls.

    A null or empty text yields only ``end_id``, and a long one spans windows. Every row is packed, even with a
    null or duplicate id, and duplicate texts share a window only if nothing else is left. Ties are broken by hash.
    Other columns are ignored, and empty input yields no pieces. Sequence ids are unique but not contiguous.
    """
    full_windows, pool = _pack_single_document_windows(
        IndexedCorpus(documents, tokenizer, end_id, shard_bytes), capacity
    )
    placements = [full_windows]
    n_tokens = pool.n_tokens + capacity * full_windows.count()
    while pool.n_tokens >= max(capacity, leftover_fraction * n_tokens):
        # Spark only cleans up the shuffle files of completed stages when the driver runs garbage collection.
        documents.sparkSession._jvm.System.gc()
        n_tokens_before, (placed, pool) = pool.n_tokens, _run_packing_round(
            pool, capacity
        )
        placements += placed
        if pool.n_tokens > (1 - _MIN_PROGRESS) * n_tokens_before:
            break
    placed = reduce(
        DataFrame.union, placements, _pack_remaining_windows(pool, capacity)
    )
    by_shard = placed.repartition(
        shuffle_partitions(documents.sparkSession), *SHARD
    ).groupBy(*SHARD)
    return by_shard.applyInArrow(_slice_pieces, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``n_tokens``, the piece ``offsets`` and the token ``ids``.

    ``ids`` is padded to ``capacity`` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
    )
    pad_length_expr = f"if(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    padding_expr = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length_expr}))"
    )
    ids_expr = f"concat(aggregate(pieces.ids, X'', (before, piece) -> concat(before, piece)), {padding_expr})"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "pieces.offset AS offsets", f"{ids_expr} AS ids"
    )
