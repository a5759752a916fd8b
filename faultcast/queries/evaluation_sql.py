"""The evaluation queries in DuckDB SQL."""

from faultcast.queries import common_sql as sql
from faultcast.queries.patterns_sql import CRISIS_EPISODES
from faultcast.schema import METRICS

_TEST_SET = f"{sql.HISTORY}, {sql.split_by_time()}, tested AS (FROM divided WHERE split = 'test')"
_REPORT_COLUMNS = "tn, fp, fn, tp, precision, recall, f1, roc_auc"
_F1 = "CASE WHEN min(crisis) < max(crisis) THEN 2 * tp / (2 * tp + fp + fn) END AS f1"


def _confusion(threshold: str) -> str:
    return f"""count(*) FILTER (crisis = 0 AND score < {threshold}) AS tn,
           count(*) FILTER (crisis = 0 AND score >= {threshold}) AS fp,
           count(*) FILTER (crisis = 1 AND score < {threshold}) AS fn,
           count(*) FILTER (crisis = 1 AND score >= {threshold}) AS tp"""


def _metrics_cte(scores_query: str) -> str:
    """Build the ``measured`` CTE of metrics per ``name`` from a query returning ``name``, ``crisis`` and ``score``."""
    return f"""standing AS (
    SELECT *, avg(crisis) OVER (PARTITION BY name ORDER BY score DESC) AS precision_here,
           (sum(1 - crisis) OVER (PARTITION BY name ORDER BY score)
            - sum(1 - crisis) OVER (PARTITION BY name, score) / 2)
           / nullif(sum(1 - crisis) OVER (PARTITION BY name), 0) AS normals_beaten
    FROM ({scores_query})),
measured AS (
    SELECT name, {_confusion("0.5")}, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall, {_F1}, avg(normals_beaten) FILTER (crisis = 1) AS roc_auc,
           coalesce(avg(precision_here) FILTER (crisis = 1), 0) AS pr_auc, avg(score) AS mean_score
    FROM standing GROUP BY name)"""


EVALUATE_CLASSIFIER = sql.build_query(
    _TEST_SET,
    sql.classifier_scores("tested"),
    _metrics_cte("SELECT 'classifier' AS name, crisis, score FROM classified"),
    f"SELECT name AS model_name, {_REPORT_COLUMNS}, pr_auc FROM measured",
)

EVALUATE_AUTOENCODER = sql.build_query(
    _TEST_SET,
    sql.reconstruction_errors("divided"),
    """limited AS (
    SELECT *, quantile_cont(round(anomaly_score, 9), 0.95) FILTER (split != 'test') OVER () AS threshold
    FROM reconstructed)""",
    _metrics_cte(
        """SELECT threshold AS name, crisis, (round(anomaly_score, 9) >= threshold)::INT AS score
        FROM limited WHERE split = 'test' AND threshold IS NOT NULL"""
    ),
    f"SELECT 'autoencoder' AS model_name, name AS threshold, {_REPORT_COLUMNS}, pr_auc FROM measured",
)

_CURVE_POINTS = """points AS (
    SELECT DISTINCT dense_rank() OVER downwards AS point_no, score AS threshold,
           count(*) FILTER (crisis = 1) OVER downwards AS tp, count(*) FILTER (crisis = 0) OVER downwards AS fp
    FROM classified WINDOW downwards AS (ORDER BY score DESC)
    UNION ALL SELECT 0, NULL, 0, 0 FROM saved_models WHERE model_name = 'classifier')"""

ROC_POINTS = sql.build_query(
    _TEST_SET,
    sql.classifier_scores("tested"),
    _CURVE_POINTS,
    "SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr FROM points",
)

PR_POINTS = sql.build_query(
    _TEST_SET,
    sql.classifier_scores("tested"),
    _CURVE_POINTS,
    """SELECT point_no, threshold, CASE WHEN point_no = 0 THEN 1 ELSE tp / (tp + fp) END AS precision,
           CASE WHEN point_no = 0 THEN 0 ELSE coalesce(tp / nullif(max(tp) OVER (), 0), 1) END AS recall
    FROM points""",
)

SCORE_HISTOGRAMS = sql.build_query(
    _TEST_SET,
    sql.risks("tested"),
    """scores AS (
    FROM (SELECT unnest(['classifier', 'autoencoder']) AS model_name, crisis,
                 round(unnest([risk_supervised, risk_unsupervised]), 9)::DECIMAL(18, 9) AS score FROM risks)
    SEMI JOIN saved_models USING (model_name))""",
    """bins AS (
    SELECT *, low + (high - low) * 0.02 * bin_no AS bin_low, low + (high - low) * 0.02 * (bin_no + 1) AS bin_high
    FROM (SELECT model_name, crisis, unnest(range(50))::INT AS bin_no,
                 min(score) - if(min(score) = max(score), 0.5, 0) AS low,
                 max(score) + if(min(score) = max(score), 0.5, 0) AS high
          FROM scores GROUP BY model_name, crisis))""",
    """SELECT model_name, crisis, bin_no, b.bin_low::DOUBLE AS bin_low, b.bin_high::DOUBLE AS bin_high,
           (SELECT count(*) FROM scores s WHERE s.model_name = b.model_name AND s.crisis = b.crisis
            AND score >= b.bin_low AND (score < b.bin_high OR bin_no = 49)) AS n_rows
    FROM bins b""",
)

CLASSIFIER_CALIBRATION = sql.build_query(
    _TEST_SET,
    sql.classifier_scores("tested"),
    """SELECT tenth / 10 AS bin_low, (tenth + 1) / 10 AS bin_high, count(*) AS n_rows,
           avg(probability) AS mean_probability, avg(crisis) AS crisis_rate
    FROM (SELECT *, least(floor(score::DECIMAL(18, 9) * 10), 9)::INT AS tenth FROM classified) GROUP BY tenth""",
)

THRESHOLD_SWEEP = sql.build_query(
    _TEST_SET,
    sql.classifier_scores("divided"),
    f"""sweep AS (
    SELECT split, threshold_pct, {_confusion("threshold_pct / 100")}, {_F1}
    FROM (SELECT split, crisis, score, unnest(range(1, 100))::INT AS threshold_pct
          FROM classified WHERE split != 'train')
    GROUP BY split, threshold_pct)""",
    """SELECT *, threshold_pct IN (SELECT threshold_pct FROM sweep WHERE split = 'validation' AND f1 IS NOT NULL
                                ORDER BY f1 DESC, threshold_pct LIMIT 1) AS chosen
    FROM sweep""",
)

COMPARE_RISK_SCORES = sql.build_query(
    _TEST_SET,
    sql.risks("divided"),
    _metrics_cte(
        """SELECT unnest(['risk_supervised', 'risk_unsupervised', 'risk_final']) AS name, crisis,
               round(unnest([risk_supervised, risk_unsupervised, risk_final]), 9) AS score
        FROM risks WHERE split = 'test'"""
    ),
    "SELECT name AS score_name, tn + fp + fn + tp AS n_test, fn + tp AS n_crisis, roc_auc, pr_auc FROM measured",
)

METRICS_BY_REGION = sql.build_query(
    _TEST_SET,
    sql.classifier_scores("tested"),
    _metrics_cte("SELECT region AS name, crisis, score FROM classified"),
    f"SELECT name AS region, {_REPORT_COLUMNS} FROM measured",
)

CRISIS_DETECTION_DELAY = sql.build_query(
    sql.HISTORY,
    sql.classifier_scores("history"),
    f"episodes AS ({CRISIS_EPISODES})",
    """SELECT e.node_id, episode_start, n_windows, min(c.window_start) AS first_alert,
           date_diff('minute', episode_start, first_alert) AS delay_minutes
    FROM episodes e LEFT JOIN (FROM classified WHERE score >= 0.5) c ON c.node_id = e.node_id
         AND c.window_start BETWEEN episode_start - INTERVAL 5 MINUTE AND episode_end - INTERVAL 5 MINUTE
    WHERE EXISTS (FROM classifier_inputs) GROUP BY e.node_id, episode_start, n_windows""",
)

FEATURE_GROUP_ABLATION = sql.build_query(
    _TEST_SET,
    f"""variants AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER () AS row_no)
    FROM (SELECT *, unnest({["none", *METRICS, "flow", "region"]}) AS withheld FROM tested))""",
    sql.classifier_scores("variants", kept="NOT starts_with(feature, withheld)"),
    _metrics_cte("SELECT withheld AS name, crisis, score FROM classified"),
    "SELECT name AS withheld, tp + fp AS n_alerts, mean_score AS mean_probability, roc_auc FROM measured",
)
