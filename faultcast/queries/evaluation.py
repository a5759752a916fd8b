"""Evaluation queries for the saved models. The *test period* is the latest 30% of distinct window start times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.analysis import behaviour
from faultcast.features.regions import region_from_indicators
from faultcast.functions.sql import double_literal
from faultcast.models import metrics
from faultcast.models.scoring import RISK_COLUMNS, RiskModels, classify, reconstruct
from faultcast.models.splits import in_test_period, split_by_time
from faultcast.models.store import AUTOENCODER, CLASSIFIER, Model, load_model
from faultcast.plans import evaluate
from faultcast.schema import LABEL
from faultcast.session import run_in_parallel
from faultcast.sources.landed import LandedTables
from faultcast.storage import materialize, new_work_folder

_SIZES = ("tn + fp + fn + tp AS n_test", "fn + tp AS n_crisis")


def _load_saved_model(spark: SparkSession, folder: str, name: str) -> Model | None:
    return load_model(spark, LandedTables(spark, folder).path("saved_models"), name)


def _load_test_period(spark: SparkSession, folder: str) -> DataFrame:
    history = LandedTables(spark, folder).history()
    return history.filter(in_test_period(history))


def _load_test_period_and_classifier(spark: SparkSession, folder: str) -> list:
    return run_in_parallel(
        spark,
        [
            lambda: _load_test_period(spark, folder),
            lambda: _load_saved_model(spark, folder, CLASSIFIER),
        ],
    )


def _curve_points(spark: SparkSession, folder: str) -> DataFrame:
    test_df, classifier = _load_test_period_and_classifier(spark, folder)
    points = metrics.compute_curve_points(
        metrics.count_by_score(classify(test_df, classifier, [LABEL]), "probability")
    )
    return points if classifier else points.limit(0)


def evaluate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Write the classifier report and return test-period confusion counts, precision, recall and AUCs."""
    tables = LandedTables(spark, folder)
    reports_dir = new_work_folder(spark, "reports")
    return evaluate.evaluate_classifier(
        spark, tables.path("window_history"), tables.path("saved_models"), reports_dir
    )


def evaluate_autoencoder(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the anomaly threshold on pre-test windows and evaluate its alerts on the test period."""
    tables = LandedTables(spark, folder)
    reports_dir = new_work_folder(spark, "reports")
    return evaluate.evaluate_autoencoder(
        spark, tables.path("window_history"), tables.path("saved_models"), reports_dir
    )


def roc_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifier's ROC curve on the test period, with a point for every distinct score."""
    return metrics.roc_curve(_curve_points(spark, folder))


def pr_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifier's precision-recall curve on the test period, with a point for every distinct score."""
    return metrics.precision_recall_curve(_curve_points(spark, folder))


def score_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 50-bin histograms of each model's scores for normal and crisis windows in the test period."""
    test_df = _load_test_period(spark, folder)

    def compute_classifier_histograms() -> DataFrame:
        scored = classify(
            test_df, _load_saved_model(spark, folder, CLASSIFIER), [LABEL]
        )
        return metrics.compute_score_histograms(
            metrics.count_by_score(scored, "probability")
        ).selectExpr(f"'{CLASSIFIER}' AS model_name", "*")

    def compute_autoencoder_histograms() -> DataFrame:
        scored = reconstruct(
            test_df, _load_saved_model(spark, folder, AUTOENCODER), [LABEL]
        ).select(LABEL, "anomaly_score")
        return evaluate.anomaly_histograms(materialize(scored)).selectExpr(
            f"'{AUTOENCODER}' AS model_name", "*"
        )

    return DataFrame.union(
        *run_in_parallel(
            spark, [compute_classifier_histograms, compute_autoencoder_histograms]
        )
    )


def classifier_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the classifier's calibration on the test period. Class weights tend to inflate its probabilities."""
    return metrics.compute_calibration(
        classify(*_load_test_period_and_classifier(spark, folder), [LABEL]),
        "probability",
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate alert thresholds in 1% steps on the validation and test splits, flagging the best by validation F1."""
    split_df = split_by_time(LandedTables(spark, folder).history())
    return behaviour.sweep_thresholds(
        split_df, _load_saved_model(spark, folder, CLASSIFIER)
    )


def compare_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the test-period ROC AUC and PR AUC of the ensemble risk score with those of each model."""
    tables = LandedTables(spark, folder)
    history = tables.history()
    is_test, risks = run_in_parallel(
        spark,
        [
            lambda: in_test_period(history),
            lambda: RiskModels.load(spark, tables.path("saved_models")).risks(
                history, ["window_start", LABEL]
            ),
        ],
    )
    score_counts = metrics.count_by_score_columns(
        risks.filter(is_test), RISK_COLUMNS, "score_name"
    )
    return metrics.summarize_metrics(score_counts, ["score_name"]).selectExpr(
        "score_name", *_SIZES, "roc_auc", "pr_auc"
    )


def metrics_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the classifier's test-period metrics per region to show where it underperforms."""
    test_df, classifier = _load_test_period_and_classifier(spark, folder)
    scored = classify(
        test_df.withColumn("region", region_from_indicators(test_df)),
        classifier,
        ["region", LABEL],
    )
    return metrics.summarize_metrics(
        metrics.count_by_score(scored, "probability", ["region"]), ["region"]
    ).drop("pr_auc", "mean_score")


def crisis_detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each crisis episode's first classifier alert, if any, and its delay in minutes (negative if early)."""
    return behaviour.compute_detection_delays(
        LandedTables(spark, folder).history(),
        _load_saved_model(spark, folder, CLASSIFIER),
    )


def feature_group_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature group importance by evaluating the classifier on the test period with each group ablated."""
    return behaviour.ablation(*_load_test_period_and_classifier(spark, folder))


def approx_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the classifier's test-period ROC AUC and PR AUC with a few thousand bins to avoid a full sort."""
    test_df, classifier = _load_test_period_and_classifier(spark, folder)
    scored = materialize(classify(test_df, classifier, [LABEL]).drop("logit"))
    summary = metrics.summarize_metrics(
        metrics.approx_count_by_score(scored, "probability")
    ).filter(F.lit(classifier is not None))
    return summary.selectExpr(
        f"'{CLASSIFIER}' AS model_name", *_SIZES, "roc_auc", "pr_auc"
    )


def approx_anomaly_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the anomaly threshold from a quantile sketch of pre-test windows and count test-period alerts."""
    history = LandedTables(spark, folder).history()
    scored = evaluate.anomaly_scores_by_period(
        history, _load_saved_model(spark, folder, AUTOENCODER)
    )
    (threshold,) = (
        scored.filter("NOT is_test")
        .selectExpr(evaluate.ANOMALY_THRESHOLD.estimate())
        .first()
    )
    return scored.selectExpr(
        f"'{AUTOENCODER}' AS model_name",
        "count_if(NOT is_test) AS n_train",
        "count_if(is_test) AS n_test",
        f"{double_literal(threshold)} AS threshold",
        f"count_if(is_test AND score >= {double_literal(threshold)}) AS n_alerts",
    ).filter("n_train > 0")
