"""The pattern queries in DuckDB SQL."""

from faultcast.queries import common_sql as sql
from faultcast.schema import METRICS

SIGNALS = tuple(
    name
    for name in sql.MODEL_FEATURES
    if not name.startswith(("mem_pct", "if_errors", "region"))
)

OUTAGE_LOG_EVIDENCE = sql.build_query(
    sql.TICKETS,
    sql.EVENTS,
    """SELECT t.*, count(c.ts) AS n_events, min(c.ts) AS first_event_ts,
           (epoch_us(min(c.ts)) - epoch_us(t.start_ts)) / 1e6 AS offset_s
    FROM (SELECT node_id, start_ts, end_ts, count(*) AS n_tickets FROM tickets GROUP BY ALL) t
    LEFT JOIN critical c ON c.node_id = t.node_id AND c.ts >= t.start_ts - INTERVAL 5 MINUTE AND c.ts < t.end_ts
    GROUP BY t.node_id, t.start_ts, t.end_ts, t.n_tickets""",
)

OUTAGE_METRIC_PATTERNS = sql.build_query(
    sql.SAMPLES,
    sql.TICKETS,
    f"""readings AS (
    SELECT unnest({list(METRICS)}) AS metric, unnest([{", ".join(METRICS)}]) AS value,
           (SELECT list(DISTINCT coalesce(cause, 'unknown')) FROM tickets t
            WHERE t.node_id = s.node_id AND t.start_ts <= s.ts AND s.ts < t.end_ts) AS causes
    FROM samples s)""",
    """SELECT cause, metric, count(*) AS n_values, avg(value) AS mean_inside, quantile_cont(value, 0.95) AS p95_inside,
           (SELECT avg(value) FROM readings r WHERE causes IS NULL AND r.metric = inside.metric) AS mean_outside
    FROM (SELECT unnest(causes) AS cause, metric, value FROM readings WHERE value IS NOT NULL) inside
    GROUP BY cause, metric""",
)

NODE_DOWNTIME = sql.build_query(
    sql.SAMPLES,
    sql.TICKETS,
    "spans AS (SELECT node_id, epoch_us(min(ts)) AS earliest, epoch_us(max(ts)) AS latest FROM samples GROUP BY 1)",
    """pieces AS (
    SELECT DISTINCT node_id, greatest(epoch_us(start_ts), earliest) AS low, least(epoch_us(end_ts), latest) AS high
    FROM tickets JOIN spans USING (node_id) WHERE low < high)""",
    """merged AS (
    SELECT node_id, (max(high) - min(low)) / 1e6 AS seconds
    FROM (SELECT *, count(*) FILTER (low > reach) OVER (PARTITION BY node_id ORDER BY low, high) AS outage
          FROM (SELECT *, max(high) OVER (PARTITION BY node_id ORDER BY low, high
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
                FROM pieces))
    GROUP BY node_id, outage)""",
    """SELECT node_id, (latest - earliest) / 1e6 AS observed_s, count(seconds) AS n_outages,
           coalesce(sum(seconds), 0) AS downtime_s, coalesce(max(seconds), 0) AS longest_s,
           1 - downtime_s / nullif(observed_s, 0) AS availability
    FROM spans LEFT JOIN merged USING (node_id) GROUP BY node_id, earliest, latest""",
)

SITE_SHARED_OUTAGES = sql.build_query(
    sql.TICKETS,
    """present AS (
    SELECT make_timestamp(max(epoch_us(landed_at))) AS now
    FROM (SELECT landed_at FROM telemetry UNION ALL SELECT landed_at FROM outages)),
windows AS (
    SELECT node_id, unnest(range(date_trunc('minute', start_ts) - INTERVAL 4 MINUTE,
                                 least(end_ts, (FROM present) + INTERVAL 1 MICROSECOND), INTERVAL 1 MINUTE)) AS start
    FROM tickets),
down AS (
    SELECT site_id, start, count(DISTINCT node_id) AS nodes
    FROM windows JOIN node_sites USING (node_id) WHERE site_id IS NOT NULL GROUP BY ALL)""",
    """SELECT site_id, count(*) AS n_outage_windows, count(*) FILTER (nodes > 1) AS n_shared_windows,
           max(nodes) AS most_nodes
    FROM down GROUP BY site_id""",
)

CRISIS_RATE_BY_REGION_DAY = sql.build_query(
    sql.HISTORY,
    """SELECT region, window_day, count(*) AS n_rows, count(*) FILTER (crisis = 1) AS n_crisis,
           avg(crisis) AS crisis_rate, count(DISTINCT node_id) AS n_nodes,
           count(DISTINCT node_id) FILTER (crisis = 1) AS n_crisis_nodes
    FROM history GROUP BY CUBE (region, window_day)""",
)

CRISIS_EPISODES = sql.build_query(
    sql.HISTORY,
    """crises AS (
    SELECT *, window_start - to_minutes(dense_rank() OVER (PARTITION BY node_id ORDER BY window_start)) AS run
    FROM history WHERE crisis = 1)""",
    """SELECT node_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 5 MINUTE AS episode_end,
           count(DISTINCT window_start) AS n_windows, max(latency_ms_max) AS peak_latency_ms,
           max(packet_loss_pct_max) AS peak_loss_pct, min(throughput_mbps_min) AS low_throughput_mbps
    FROM crises GROUP BY node_id, run""",
)

_UNPIVOTED_SIGNALS = f"""cells AS (
    SELECT row_no, region, crisis AS y, unnest({list(SIGNALS)}) AS feature, unnest([{", ".join(SIGNALS)}]) AS x
    FROM history)"""


def _average_rank(column: str, partition_by: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {column})"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {column}) + ({tie_count} - 1) / 2 AS rank_{column}"


def _ranks_cte(source: str, partition_by: str) -> str:
    return f"ranked AS (SELECT *, {_average_rank('x', partition_by)}, {_average_rank('y', partition_by)} FROM {source})"


def _rho(a: str = "rank_x", b: str = "rank_y") -> str:
    return f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS rho"


CORRELATE_PATTERNS = sql.build_query(
    sql.HISTORY,
    _UNPIVOTED_SIGNALS,
    _ranks_cte("cells", "feature"),
    f"""SELECT row_number() OVER (
               ORDER BY round(abs(rho), 9) DESC NULLS LAST, list_position({list(SIGNALS)}, feature))::INT AS place, *
    FROM (SELECT feature, {_rho()} FROM ranked GROUP BY feature) QUALIFY place <= 15""",
)

SPEARMAN_MATRIX = sql.build_query(
    sql.HISTORY,
    _UNPIVOTED_SIGNALS,
    _ranks_cte("cells", "feature"),
    f"""SELECT a.feature AS feature_a, b.feature AS feature_b, {_rho("a.rank_x", "b.rank_x")}
    FROM ranked a JOIN ranked b USING (row_no) GROUP BY a.feature, b.feature""",
)

LABEL_CORRELATION_BY_REGION = sql.build_query(
    sql.HISTORY,
    _UNPIVOTED_SIGNALS,
    _ranks_cte("cells", "region, feature"),
    f"SELECT region, feature, count(*) AS n_rows, {_rho()} FROM ranked GROUP BY region, feature",
)

NODE_METRIC_CORRELATION = sql.build_query(
    sql.SAMPLES,
    """pairs AS (
    SELECT node_id, latency_ms AS y, unnest(['cpu_pct', 'throughput_mbps', 'packet_loss_pct']) AS metric,
           unnest([cpu_pct, throughput_mbps, packet_loss_pct]) AS x
    FROM samples)""",
    _ranks_cte("pairs WHERE x IS NOT NULL AND y IS NOT NULL", "node_id, metric"),
    f"""SELECT node_id, metric, count(rank_x) AS n_pairs, {_rho()}
    FROM (SELECT DISTINCT node_id, metric FROM pairs) LEFT JOIN ranked USING (node_id, metric)
    GROUP BY node_id, metric""",
)

SYSLOG_PATTERN_DISCOVERY = sql.build_query(
    sql.EVENTS,
    sql.TICKETS,
    r"""worded AS (
    SELECT *, regexp_extract_all(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                 '[^\s\v]+') AS words
    FROM log_events),
placed AS (
    SELECT node_id, line_no IN (SELECT line_no FROM critical) AS is_critical,
           coalesce(array_to_string([
               CASE WHEN regexp_matches(words[i], '[0-9]') THEN '<*>' ELSE words[i] END
               FOR i IN range(1, len(words) + 1)
               IF i = 1 OR NOT (regexp_matches(words[i], '[0-9]') AND regexp_matches(words[i - 1], '[0-9]'))
           ], ' '), '') AS pattern,
           EXISTS (FROM tickets t WHERE t.node_id = e.node_id AND t.start_ts <= e.ts AND e.ts < t.end_ts) AS during,
           EXISTS (FROM tickets t WHERE t.node_id = e.node_id AND e.ts < t.start_ts
                   AND t.start_ts <= e.ts + INTERVAL 5 MINUTE) AS ahead
    FROM worded e)""",
    """SELECT pattern, count(*) AS n_events, count(DISTINCT node_id) AS n_nodes,
           count(*) FILTER (is_critical) AS n_critical, count(*) FILTER (during) AS n_during,
           count(*) FILTER (ahead AND NOT during) AS n_before,
           avg((during OR ahead)::INT) / nullif((SELECT avg((during OR ahead)::INT) FROM placed), 0) AS lift
    FROM placed GROUP BY pattern""",
)
