import numpy as np
import pyarrow as pa
import pytest

from faultcast.models import metrics
from faultcast.session import create_local_df
from faultcast.storage import materialize


def tally(spark, *rows):
    return metrics.count_by_score(
        create_local_df(spark, rows, "crisis int, p double"), "p"
    )


def test_metrics_with_tied_scores(spark):
    summary = metrics.summarize_metrics(
        tally(spark, (1, 0.9), (0, 0.5), (1, 0.5 - 1e-12), (1, 0.2), (0, 0.1))
    ).first()
    assert [summary[name] for name in metrics.REPORT_COLUMNS] == pytest.approx(
        [1, 1, 1, 2, 2 / 3, 2 / 3, 2 / 3, 4.5 / 6, (1 + 2 / 3 + 3 / 4) / 3]
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(0, 0.1), (0, 0.2)], (2, 0, 0, 0, 0, 0, None, None, 0)),
        ([(1, 0.1), (1, 0.7)], (0, 0, 1, 1, 1, 0.5, None, None, 1)),
        ([], (0, 0, 0, 0, 0, 0, None, None, 0)),
    ],
)
def test_undefined_metrics_are_null_when_a_class_is_missing(spark, rows, expected):
    assert (
        metrics.summarize_metrics(tally(spark, *rows))
        .select(*metrics.REPORT_COLUMNS)
        .first()
        == expected
    )


def test_curves_with_no_positive_labels(spark):
    points_df = metrics.compute_curve_points(tally(spark, (0, 0.3), (0, 0.3)))
    assert sorted(metrics.roc_curve(points_df).collect()) == [
        (0, None, 0, 0, None, 0),
        (1, 0.3, 0, 2, None, 1),
    ]
    assert sorted(metrics.precision_recall_curve(points_df).collect()) == [
        (0, None, 1, 0),
        (1, 0.3, 0, 1),
    ]


def test_histogram_bins_are_right_open_except_the_last(spark):
    bins = metrics.compute_score_histograms(
        tally(spark, (0, 0.1), (0, 0.3), (0, 0.6), (1, 0.7), (1, 0.7))
    ).collect()
    assert len(bins) == 100
    non_empty_bins = {
        (row.crisis, row.bin_no): (row.n_rows, row.bin_low)
        for row in bins
        if row.n_rows
    }
    assert non_empty_bins == {
        (0, 0): (1, 0.1),
        (0, 20): (1, 0.3),
        (0, 49): (1, 0.59),
        (1, 25): (2, 0.7),
    }


@pytest.mark.parametrize(
    ("crisis_share", "spread"), [(0.001, 1.0), (0.4, 1.0), (0.4, 1e-5)]
)
def test_approx_auc_is_accurate_for_imbalanced_classes_and_narrow_score_ranges(
    spark, crisis_share, spread
):
    rng = np.random.default_rng(6)
    labels = (rng.random(40_000) < crisis_share).astype(np.int32)
    scores = pa.table({"crisis": labels, "p": spread * rng.beta(1 + 3 * labels, 5)})
    df = materialize(spark.createDataFrame(scores))
    approx_counts_df = metrics.approx_count_by_score(df, "p", n_cuts=1000)
    assert approx_counts_df.count() <= 2003
    exact = metrics.summarize_metrics(metrics.count_by_score(df, "p")).first()
    approx = metrics.summarize_metrics(approx_counts_df).first()
    assert approx.roc_auc == pytest.approx(exact.roc_auc, abs=0.001)
    assert approx.pr_auc == pytest.approx(exact.pr_auc, abs=0.002)
