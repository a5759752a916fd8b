"""Binary classification metrics for crisis (positive) versus normal (negative) windows.

Metrics are derived from *score counts*: the number of positive and negative rows per distinct score. Rows are
pre-aggregated within their partitions, and tied rows always fall on the same side of a threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate, double_literal
from faultcast.models.scoring import ALERT_THRESHOLD, SCORE_DECIMALS, round_score
from faultcast.operators.ordering import with_running_aggregates, with_bucket
from faultcast.schema import LABEL
from faultcast.session import create_local_df
from faultcast.storage import materialize

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
REPORT_COLUMNS = (*CONFUSION_COLUMNS, "precision", "recall", "f1", "roc_auc", "pr_auc")

_CLASS_COUNTS = {
    "positives": f"count_if({LABEL} = 1)",
    "negatives": f"count_if({LABEL} = 0)",
}
_F1 = "if(tp + fn > 0 AND tn + fp > 0, 2 * tp / (2 * tp + fp + fn), NULL) AS f1"
_SCORE_SCALE = 10**SCORE_DECIMALS


def _to_fixed_point(score_col: str) -> str:
    """Return SQL that scales a rounded score to an integer, so binning is free of floating-point error."""
    return f"bigint(rint(round({score_col}, {SCORE_DECIMALS}) * {_SCORE_SCALE}))"


def count_by_score(
    df: DataFrame, score_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and rounded ``score``."""
    return materialize(
        aggregate(
            df.withColumn("score", round_score(score_col)),
            [*keys, "score"],
            _CLASS_COUNTS,
        )
    )


def count_by_score_columns(
    df: DataFrame, score_cols: Sequence[str], key: str
) -> DataFrame:
    """Compute score counts per score column, named in ``key``. Each gets a group even if ``df`` is empty."""
    names_df = create_local_df(
        df.sparkSession, [(name,) for name in score_cols], f"{key} string"
    )
    unpivoted_df = df.unpivot(LABEL, list(score_cols), key, "value").unionByName(
        names_df, allowMissingColumns=True
    )
    return count_by_score(unpivoted_df, "value", [key])


def _with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each score's descending rank and the cumulative positives and negatives at or above it."""
    sums = {
        "point_no": F.lit(1),
        "caught": F.col("positives"),
        "false_alarms": F.col("negatives"),
    }
    return with_running_aggregates(
        counts_df.withColumn("_down", -F.col("score")), keys, ["_down"], sums
    )


def summarize_metrics(
    counts_df: DataFrame, keys: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute each group's confusion matrix, precision, recall and F1 at ``threshold``, plus ROC and PR AUC.

    ``roc_auc`` is the probability that a positive outscores a negative, with ties counting half. ``pr_auc`` is
    average precision, without interpolation. Precision, recall and ``pr_auc`` are 0 where undefined;
    ``f1`` and ``roc_auc`` are null if only one class is present. ``mean_score`` averages over all rows.
    """

    def count_expr(column: str, comparison: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE score {comparison} {double_literal(threshold)}), 0)"

    concordant_pairs = "sum(negatives * (caught - positives / 2))"
    cumulative_precision = "try_divide(caught, caught + false_alarms)"
    aggregations = {
        "tn": count_expr("negatives", "<"),
        "fp": count_expr("negatives", ">="),
        "fn": count_expr("positives", "<"),
        "tp": count_expr("positives", ">="),
        "roc_auc": f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))",
        "pr_auc": f"coalesce(try_divide(sum({cumulative_precision} * positives), sum(positives)), 0D)",
        "mean_score": "try_divide(sum(score * (positives + negatives)), sum(positives + negatives))",
    }
    return aggregate(
        _with_cumulative_counts(counts_df, keys), keys, aggregations
    ).selectExpr(
        *keys,
        *CONFUSION_COLUMNS,
        "coalesce(try_divide(tp, tp + fp), 0D) AS precision",
        "coalesce(try_divide(tp, tp + fn), 0D) AS recall",
        _F1,
        "roc_auc",
        "pr_auc",
        "mean_score",
    )


def compute_curve_points(counts_df: DataFrame) -> DataFrame:
    """Compute ROC and PR curve points, one per distinct score in descending order. Point 0 predicts no positives."""
    positives, negatives = counts_df.selectExpr(
        "coalesce(sum(positives), 0)", "coalesce(sum(negatives), 0)"
    ).first()
    origin_df = create_local_df(
        counts_df.sparkSession,
        [(0, None, 0, 0)],
        "point_no long, threshold double, tp long, fp long",
    )
    points_df = _with_cumulative_counts(counts_df).selectExpr(
        "point_no", "score AS threshold", "caught AS tp", "false_alarms AS fp"
    )
    return origin_df.union(points_df).selectExpr(
        "*",
        f"try_divide(tp, {positives}L) AS tpr",
        f"try_divide(fp, {negatives}L) AS fpr",
        "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
        f"if(point_no = 0, 0D, coalesce(try_divide(tp, {positives}L), 1D)) AS recall",
    )


def roc_curve(points_df: DataFrame) -> DataFrame:
    return points_df.drop("precision", "recall")


def precision_recall_curve(points_df: DataFrame) -> DataFrame:
    return points_df.select("point_no", "threshold", "precision", "recall")


def compute_score_histograms(counts_df: DataFrame, n_bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram over each class's score range. The last bin includes its upper edge.

    A class with a single distinct score uses a range of 0.5 on either side of it.
    """
    class_counts_df = counts_df.selectExpr(
        f"{_to_fixed_point('score')} AS ticks",
        f"stack(2, 0, negatives, 1, positives) AS ({LABEL}, n_rows)",
    ).filter("n_rows > 0")
    padding = f"if(min(ticks) = max(ticks), {_SCORE_SCALE // 2}, 0)"
    range_exprs = {
        "low": f"min(ticks) - {padding}",
        "width": f"max(ticks) - min(ticks) + 2 * {padding}",
    }
    ranges_df = aggregate(class_counts_df, [LABEL], range_exprs)  # At most two rows.
    binned_df = class_counts_df.join(F.broadcast(ranges_df), LABEL).selectExpr(
        LABEL,
        "low",
        "width",
        f"int(least((ticks - low) * {n_bins} div width, {n_bins - 1})) AS bin_no",
        "n_rows",
    )
    empty_bins_df = ranges_df.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin_no", "0L AS n_rows"
    )
    bins_df = aggregate(
        binned_df.union(empty_bins_df),
        [LABEL, "low", "width", "bin_no"],
        {"n_rows": "sum(n_rows)"},
    )
    return bins_df.selectExpr(
        LABEL,
        "bin_no",
        f"(low + width * bin_no / {n_bins}) / {_SCORE_SCALE} AS bin_low",
        f"(low + width * (bin_no + 1) / {n_bins}) / {_SCORE_SCALE} AS bin_high",
        "n_rows",
    )


def compute_calibration(
    df: DataFrame, probability_col: str, n_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed crisis rate per non-empty, equal-width bin over [0, 1]."""
    binned_df = df.selectExpr(
        "*",
        f"least({_to_fixed_point(probability_col)} * {n_bins} div {_SCORE_SCALE}, {n_bins - 1}) AS bin",
    )
    aggregations = {
        "bin_low": f"bin / {n_bins}",
        "bin_high": f"(bin + 1) / {n_bins}",
        "n_rows": "count(*)",
        "mean_probability": f"avg({probability_col})",
        "crisis_rate": f"avg({LABEL})",
    }
    return aggregate(binned_df, ["bin"], aggregations).drop("bin")


def confusion_by_percent(
    df: DataFrame, score_col: str, key: str, groups: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix and F1 for each ``key`` value in ``groups`` at ``threshold_pct`` 1 to 99."""
    binned_df = df.withColumn(
        "threshold_pct",
        F.expr(f"int({_to_fixed_point(score_col)} div {_SCORE_SCALE // 100})"),
    )
    grid_df = create_local_df(
        df.sparkSession,
        [(group, percent) for group in groups for percent in range(1, 100)],
        f"{key} string, threshold_pct int",
    )
    counts_df = aggregate(
        binned_df.unionByName(grid_df, allowMissingColumns=True),
        [key, "threshold_pct"],
        _CLASS_COUNTS,
    )
    window = Window.partitionBy(key).orderBy("threshold_pct")
    below = window.rowsBetween(Window.unboundedPreceding, -1)
    at_or_above = window.rowsBetween(0, Window.unboundedFollowing)
    specs = zip(
        CONFUSION_COLUMNS,
        ("negatives", "negatives", "positives", "positives"),
        (below, at_or_above) * 2,
        strict=True,
    )
    confusion_df = counts_df.withColumns(
        {
            name: F.coalesce(F.sum(column).over(frame), F.lit(0))
            for name, column, frame in specs
        }
    )
    return confusion_df.filter("threshold_pct BETWEEN 1 AND 99").selectExpr(
        key, "threshold_pct", *CONFUSION_COLUMNS, _F1
    )


def approx_count_by_score(
    df: DataFrame, score_col: str, n_cuts: int = 4000
) -> DataFrame:
    """Approximate the score counts in at most ``2 * n_cuts + 3`` rows with nearly the same AUCs. Scans ``df`` twice.

    Scores are binned at approximate quantiles of the *positive* rows, and each cut point gets its own bin. Only
    rows between two cut points lose their order, and each such bin holds about ``1 / n_cuts`` of the positives
    regardless of the score distribution. The output ``score`` column is the bin index.
    """
    scores_df = df.select(round_score(score_col).alias("value"), LABEL)
    quantiles = ", ".join(f"{step / n_cuts}D" for step in range(n_cuts + 1))
    percentile_expr = f"percentile_approx(value, array({quantiles}), {4 * n_cuts})"
    cuts = sorted(
        set(
            scores_df.filter(f"{LABEL} = 1").selectExpr(percentile_expr).first()[0]
            or [0.0]
        )
    )
    with_cuts_df = scores_df.withColumn(
        "cuts", F.expr(f"array({', '.join(f'{cut!r}D' for cut in cuts)})")
    )
    binned_df = with_bucket(
        with_cuts_df, "value", "cuts", len(cuts), "passed"
    ).selectExpr(
        "double(2 * passed - int(get(cuts, passed - 1) <=> value)) AS score", LABEL
    )
    return materialize(aggregate(binned_df, ["score"], _CLASS_COUNTS))
