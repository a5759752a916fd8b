"""The label and dataset queries in DuckDB SQL."""

from faultcast.queries import common_sql as sql
from faultcast.schema import FLOW_FEATURES, TELEMETRY_FEATURES

LABEL_OUTAGES = sql.build_query(
    sql.SAMPLES,
    sql.TICKETS,
    sql.spine(),
    f"SELECT node_id, window_start, ({sql.IN_OUTAGE})::INT AS in_outage FROM windows w",
)

LABEL_SYSLOG = sql.build_query(
    sql.SAMPLES,
    sql.EVENTS,
    sql.spine(),
    f"SELECT node_id, window_start, ({sql.HAS_CRITICAL})::INT AS has_critical FROM windows w",
)

LABEL_METRICS = """
    SELECT *, (is_slow OR is_lossy)::INT AS metric_label
    FROM (SELECT row_no, {} AS is_slow, {} AS is_lossy FROM window_history)
""".format(*sql.metric_rule("window_history"))

LABEL_BOTNET_BURSTS = sql.build_query(
    sql.SAMPLES,
    sql.FUSED,
    f"""SELECT node_id, window_start, flow_count::BIGINT AS flow_count, flow_botnet_frac,
           (SELECT quantile_cont(flow_count, 0.90) FROM fused) AS count_threshold
    FROM fused WHERE {sql.burst_rule("fused")}""",
)

LABEL_SOURCE_OVERLAP = sql.build_query(
    sql.SAMPLES,
    sql.EVENTS,
    sql.TICKETS,
    sql.FUSED,
    f"""signs AS (
    SELECT node_id, {sql.IN_OUTAGE} AS by_outage, {sql.HAS_CRITICAL} AS by_syslog,
           {" OR ".join(sql.metric_rule("fused"))} AS by_metrics, {sql.burst_rule("fused")} AS by_burst
    FROM fused w)""",
    "SELECT * EXCLUDE (node_id), count(*) AS n_windows, count(DISTINCT node_id) AS n_nodes FROM signs GROUP BY ALL",
)

LABELS_LATE_TICKETS = sql.build_query(
    sql.SAMPLES,
    sql.EVENTS,
    sql.TICKETS,
    sql.windows_containing(bounded=True),
    f"""evidence AS (
    SELECT *, {sql.HAS_CRITICAL} AS logged,
           (SELECT date_trunc('hour', min(landed_at)) FROM tickets t WHERE {sql.OVERLAPS}) AS filed
    FROM windows w)""",
    """SELECT node_id, window_start, (logged OR filed IS NOT NULL)::INT AS crisis,
           CASE WHEN NOT logged THEN filed END AS relabelled_at
    FROM evidence""",
)

BUILD_DATASET = sql.build_query(
    sql.SAMPLES,
    sql.EVENTS,
    sql.TICKETS,
    sql.FUSED,
    sql.located("fused"),
    f"marked AS (SELECT *, {sql.IN_OUTAGE} OR {sql.HAS_CRITICAL} AS reported FROM located w)",
    f"""SELECT node_id, window_start, {", ".join(TELEMETRY_FEATURES + FLOW_FEATURES)}, region,
           (CASE WHEN (SELECT bool_or(reported) FROM marked) THEN reported
                 ELSE {" OR ".join(sql.metric_rule("marked"))} END
            OR {sql.burst_rule("marked")})::INT AS crisis
    FROM marked""",
)

BUILD_DATASET_TELEMETRY_ONLY = sql.build_query(
    sql.SAMPLES,
    sql.spine(),
    sql.TELEMETRY_STATS,
    f"""SELECT * EXCLUDE (window_end, n_samples), ({" OR ".join(sql.metric_rule("features"))})::INT AS crisis
    FROM features""",
)

DATASET_EXPORT_FORMATS = sql.build_query(
    sql.HISTORY,
    f"""SELECT unnest(['csv', 'parquet']) AS file_format, node_id, count(*) AS n_rows, sum(crisis)::BIGINT AS n_crisis,
           min(window_start) AS first_window, max(window_start) AS last_window,
           sum(list_sum([abs(x) FOR x IN {sql.FEATURE_VECTOR}])) AS feature_total
    FROM history GROUP BY node_id""",
)

TICKET_LABEL_AUDIT = sql.build_query(
    sql.SAMPLES,
    sql.windows_containing(bounded=True),
    f"""filed AS MATERIALIZED (
    SELECT row_number() OVER () AS ticket, node_id, start_ts, end_ts,
           {sql.parse_timestamp("start_ts")} AS began, {sql.parse_timestamp("end_ts")} AS ended
    FROM outages),
marks AS (
    SELECT ticket, count(*) OVER (PARTITION BY w.node_id, w.window_start) AS n_tickets
    FROM filed t JOIN windows w ON t.node_id = w.node_id AND t.began < w.window_end AND t.ended > w.window_start),
counted AS (
    SELECT *, (SELECT count(*) FROM marks m WHERE m.ticket = t.ticket) AS n_windows,
           (SELECT count(*) FROM marks m WHERE m.ticket = t.ticket AND n_tickets = 1) AS n_sole,
           (SELECT count(*) FROM windows w WHERE w.node_id = t.node_id) AS node_windows
    FROM filed t)""",
    """SELECT node_id, start_ts, end_ts,
           CASE WHEN began IS NULL OR ended IS NULL THEN 'bad_time' WHEN node_id IS NULL THEN 'no_node'
                WHEN node_id NOT IN (SELECT node_id FROM samples) THEN 'unknown_node'
                WHEN n_windows = 0 THEN 'no_window' ELSE 'used' END AS status,
           n_windows, n_sole, n_windows / nullif(node_windows, 0) AS node_share
    FROM counted""",
)

LABEL_REVISIONS = sql.build_query(
    sql.SAMPLES,
    sql.TICKETS,
    sql.spine(),
    f"""versions AS (
    SELECT node_id, {sql.IN_OUTAGE} AS now,
           EXISTS (FROM tickets t WHERE {sql.OVERLAPS} AND t.landed_at <= t.start_ts + INTERVAL 1 HOUR) AS earlier
    FROM windows w)""",
    """SELECT node_id, count(*) AS n_windows, count(*) FILTER (earlier) AS n_earlier,
           count(*) FILTER (now) AS n_current, count(*) FILTER (now != earlier) AS n_changed
    FROM versions GROUP BY node_id""",
)

DATASET_FEATURES_BY_DAY = sql.build_query(
    sql.SAMPLES,
    sql.EVENTS,
    sql.TICKETS,
    sql.FUSED,
    f"""SELECT node_id, window_start, {", ".join(TELEMETRY_FEATURES + FLOW_FEATURES)},
           ({sql.IN_OUTAGE})::INT AS in_outage, ({sql.HAS_CRITICAL})::INT AS has_critical
    FROM fused w""",
)
