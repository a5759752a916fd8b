"""The preparation queries in DuckDB SQL, for histories with at least ten distinct timestamps."""

from faultcast.queries import common_sql as sql

TIME_SPLIT = sql.build_query(
    sql.HISTORY, sql.split_by_time(), "SELECT row_no, window_start, split FROM divided"
)

CLASS_BALANCE = sql.build_query(
    sql.HISTORY,
    sql.split_by_time(),
    """SELECT split, min(window_start) AS first_window, max(window_start) AS last_window,
           count(DISTINCT window_start) AS n_times,
           count(*) FILTER (crisis = 1) AS n_positive, count(*) FILTER (crisis = 0) AS n_negative,
           CASE WHEN split = 'train' THEN n_negative / nullif(n_positive, 0) END AS pos_weight
    FROM divided GROUP BY split""",
)

NORMAL_WINDOWS_SPLIT = sql.build_query(
    sql.HISTORY,
    """chosen AS (
    FROM (SELECT *, count(*) FILTER (crisis = 0) OVER () < 100 AS used_all FROM history)
    WHERE used_all OR crisis = 0)""",
    sql.split_by_time("chosen", test_tenths=2),
    "SELECT row_no, window_start, split, used_all FROM divided",
)

_SCALER = f"""cells AS (
    SELECT row_no, split, crisis, unnest({list(sql.MODEL_FEATURES)}) AS feature,
           unnest(range({len(sql.MODEL_FEATURES)}))::INT AS slot, unnest({sql.FEATURE_VECTOR}) AS x
    FROM divided),
scaler AS (
    SELECT feature, slot, favg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale
    FROM cells WHERE split = 'train' GROUP BY feature, slot)"""

SCALER_FIT = sql.build_query(sql.HISTORY, sql.split_by_time(), _SCALER, "FROM scaler")

STANDARDIZE_FEATURES = sql.build_query(
    sql.HISTORY,
    sql.split_by_time(),
    _SCALER,
    """SELECT row_no, split, crisis, list((x - mean) / scale ORDER BY slot) AS features
    FROM cells JOIN scaler USING (slot) GROUP BY row_no, split, crisis""",
)
