"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's budget is first filled with full epochs. For the remainder, each document gets an exponential
sampling key divided by its quality weight, and documents are selected in key order while their cumulative size
fits. Keys are hash-based, so reruns and task retries are deterministic. Everything runs in the JVM, only narrow
rows are shuffled, and running sums are computed in chunks, so sources can be arbitrarily large.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate, double_literal
from faultcast.operators.joins import Lookup, replicate_rows
from faultcast.operators.ordering import with_row_number, with_running_aggregates
from faultcast.storage import store_with_metrics, spool

_SLAB_ROWS = 100
_ROW_KEY = ["_id", "_content"]

#: A transform that takes one row per ``source`` with its ``source_size`` and adds a positive ``weight`` column.
SourceWeights = Callable[[DataFrame], DataFrame]


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def prose_weight(text_col: str = "text") -> Column:
    """Return a heuristic quality weight: 1 for plain prose, falling to 0.5 at one symbol per 20 bytes."""
    symbol_count = F.regexp_count(text_col, F.lit(r"[!#$%&*+<=>@\\^_|~]"))
    return F.coalesce(
        1 / (1 + 20 * F.try_divide(symbol_count, F.octet_length(text_col))), F.lit(1.0)
    )


def cyclic_weights(pattern: Sequence[float]) -> SourceWeights:
    """Return a transform that weights sources by cycling through ``pattern``, in code point order with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_row_number(
            sources_df.withColumn("_name", _source_key()),
            ["_name"],
            "_position",
            start=0,
        )
        weight = F.array(*[F.lit(float(weight)) for weight in pattern])[
            F.expr(f"int(_position % {len(pattern)})")
        ]
        return ranked_df.withColumn("weight", weight).drop("_name", "_position")

    return assign_weights


def _source_key() -> Column:
    """Return a non-null key for ``source`` that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _row_key_columns() -> dict[str, Column]:
    """Return non-null join keys that are equal for duplicate rows and differ otherwise."""
    content_hash = F.xxhash64(
        _source_key(), F.col("text"), F.col("text").isNull(), F.col("doc_id").isNull()
    )
    return {
        "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "_content": content_hash,
    }


def allocate_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``budget`` by ``weight``, capping each source's ``target`` at ``max_epochs`` times its size.

    This is water-filling: redistributing the excess converges to targets of ``min(limit, level * weight)``. Capping
    the sources that saturate first and splitting the rest by weight never exceeds that level, and equals it for the
    right number of capped sources. The level is therefore a maximum over running sums and needs no iteration.
    """
    limits_df = sources_df.selectExpr(
        "*", f"double(source_size) * {max_epochs} AS _limit"
    )
    limits_df, (total_weight,) = store_with_metrics(
        limits_df.withColumn("_full_at", F.expr("_limit / weight")), "sum(weight)"
    )
    cumulative_df = with_running_aggregates(
        limits_df,
        [],
        ["_full_at"],
        {"_limits": F.col("_limit"), "_weights": F.col("weight")},
    )
    remaining_budget = f"{double_literal(budget)} - _limits + _limit"
    remaining_weight = f"{double_literal(total_weight)} - _weights + weight"
    (level,) = cumulative_df.selectExpr(
        f"max(({remaining_budget}) / ({remaining_weight}))"
    ).first()
    target = F.expr(f"least(_limit, weight * {double_literal(level)})")
    return limits_df.withColumn("target", target).drop("_limit", "_full_at")


class DataMixture:
    """A weighted sample of ``documents`` (``doc_id``, ``source``, ``text``), with a copy count per document.

    A budget of ``budget_share`` times the total ``size`` is allocated to sources by weight, up to ``max_epochs``
    epochs per source. Documents are never split, so a source deviates from its target by at most half a
    document. A document with twice the ``quality`` is twice as likely to be sampled next.

    Null sources and null IDs are treated as ordinary values. Documents without a positive quality are sampled
    last, and ties are broken by ID. Documents of size 0, such as those with null text, are excluded.
    Duplicate rows count separately and are sampled consecutively. Other columns do not affect sampling.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: SourceWeights,
        budget_share: float,
        max_epochs: int,
        size: Column | None = None,
        quality: Column | None = None,
        seed: int = 0,
    ):
        self._documents = documents
        metadata_df = documents.select(
            *[col.alias(name) for name, col in _row_key_columns().items()],
            "doc_id",
            "source",
            F.coalesce(word_count() if size is None else size, F.lit(0))
            .cast("long")
            .alias("size"),
            (prose_weight() if quality is None else quality)
            .cast("double")
            .alias("quality"),
        )
        dedup_aggs = {
            "n_rows": "count(*)",
            "size": "max(size)",
            "quality": "max(quality)",
        }
        deduped_df = aggregate(metadata_df, [*_ROW_KEY, "doc_id", "source"], dedup_aggs)
        deduped_df, (total_size, self._most_rows) = store_with_metrics(
            deduped_df, "sum(size * n_rows)", "max(n_rows)", store=spool
        )
        self._most_copies = (self._most_rows or 1) * max_epochs

        sources_df = spool(
            aggregate(
                deduped_df,
                ["source"],
                {"source_size": "sum(size * n_rows)", "n_rows": "count(*)"},
            )
        )
        targets_df = allocate_source_targets(
            weights(sources_df), budget_share * (total_size or 0), max_epochs
        )
        targets_df = targets_df.select(
            _source_key().alias("_source"), "source_size", "target", "n_rows"
        )
        target_lookup = Lookup.of(targets_df, ["_source"])

        uniform_expr = f"(shiftrightunsigned(xxhash64({seed}L, _id, _content), 11) + 1) / pow(2, 53)"
        sampling_key_expr = f"-ln({uniform_expr}) / if(quality > 0 AND NOT isnan(quality), quality, 1e-300)"
        keyed_df = deduped_df.withColumns(
            {"_source": _source_key(), "sampling_key": F.expr(sampling_key_expr)}
        )
        order_cols = ["sampling_key", *_ROW_KEY]
        cumulative_df = with_running_aggregates(
            keyed_df,
            ["_source"],
            order_cols,
            {"_through": F.expr("size * n_rows")},
            slab_rows=_SLAB_ROWS,
        )
        remaining_budget = (
            "target - epochs * source_size - (_through - size * _repeats)"
        )
        extra_copies = f"if(size > 0, greatest(0, least(_repeats, floor(({remaining_budget}) / size + 0.5))), 0)"
        self._drawn = (
            target_lookup.matched(cumulative_df.withColumnRenamed("n_rows", "_repeats"))
            .withColumn(
                "epochs", F.expr("if(size > 0, floor(target / source_size), 0L)")
            )
            .withColumn("_extra", F.expr(extra_copies))
        )

    def decisions(self) -> DataFrame:
        """Return each input row's source size and ``target``, its ``copies``, and their total size, ``taken``."""
        stack_expr = (
            "stack(2, _extra, epochs + 1, _repeats - _extra, epochs) AS (_n, copies)"
        )
        df = replicate_rows(
            self._drawn.selectExpr("*", stack_expr).filter("_n > 0"),
            _ROW_KEY,
            "_n",
            self._most_rows or 1,
        )
        return df.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
            "sampling_key",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with all original columns and one row per sampled copy."""
        copies_df = self._drawn.selectExpr(
            *_ROW_KEY, "epochs * _repeats + _extra AS _n"
        ).filter("_n > 0")
        keyed_df = self._documents.select(
            *[col.alias(name) for name, col in _row_key_columns().items()],
            F.struct("*").alias("_row"),
        )
        if self._most_rows != 1:
            keyed_df = keyed_df.dropDuplicates(_ROW_KEY)
        sampled_df = keyed_df.join(copies_df.hint("shuffle_hash"), _ROW_KEY)
        return replicate_rows(sampled_df, _ROW_KEY, "_n", self._most_copies).select(
            "_row.*"
        )
