"""The risk queries in DuckDB SQL."""

from faultcast.queries import common_sql as sql

RISK_COLUMNS = "risk_supervised, risk_unsupervised, risk_final"

CLASSIFIER_SCORES = sql.build_query(
    sql.HISTORY,
    sql.classifier_scores("history"),
    """SELECT row_no, node_id, window_start, logit, probability, (probability >= 0.5)::INT AS predicted
    FROM classified""",
)

ANOMALY_SCORES = sql.build_query(
    sql.HISTORY,
    sql.reconstruction_errors("history"),
    """SELECT row_no, node_id, window_start, anomaly_score, feature AS top_feature, list_max(errors) AS top_error
    FROM reconstructed JOIN autoencoder_inputs ON slot = list_position(errors, list_max(errors))""",
)

INFER_RISK = sql.build_query(
    sql.HISTORY,
    sql.risks("history"),
    f"""SELECT row_no, node_id, window_start, {RISK_COLUMNS},
           row_number() OVER (ORDER BY round(risk_final, 9) DESC, row_no) AS risk_rank
    FROM risks""",
)

SCORE_FRESH_WINDOWS = sql.build_query(
    sql.SAMPLES,
    sql.FUSED,
    sql.located("fused"),
    sql.risks("located"),
    f"SELECT node_id, window_start, region, {RISK_COLUMNS} FROM risks",
)

TOP_RISK_NODES = sql.build_query(
    sql.HISTORY,
    sql.risks("history"),
    """peaks AS (
    SELECT window_day, node_id, max(round(risk_final, 9)) AS peak_risk,
           first(window_start ORDER BY round(risk_final, 9) DESC, window_start) AS peak_window, count(*) AS n_rows
    FROM risks GROUP BY window_day, node_id)""",
    """SELECT window_day, row_number() OVER (PARTITION BY window_day ORDER BY peak_risk DESC, node_id)::INT AS place,
           node_id, peak_risk, peak_window, n_rows
    FROM peaks QUALIFY place <= 10""",
)

RISK_DAILY_BACKFILL = sql.build_query(
    sql.HISTORY,
    sql.risks("history", scale="OVER (PARTITION BY history.window_day)"),
    f"SELECT row_no, window_day, {RISK_COLUMNS} FROM risks",
)

FEATURE_DRIFT = sql.build_query(
    sql.HISTORY,
    sql.classifier_scores("history"),
    """SELECT window_day, feature, count(*) AS n_rows, avg(value) AS scaled_mean, stddev_pop(value) AS scaled_std,
           quantile_cont(value, 0.95) AS scaled_p95
    FROM (SELECT row_no, unnest(x) AS value, generate_subscripts(x, 1) AS slot FROM classifier_0)
    JOIN history USING (row_no) JOIN classifier_inputs USING (slot) GROUP BY window_day, feature""",
)
