"""The window queries in DuckDB SQL."""

from faultcast.queries import common_sql as sql
from faultcast.schema import SLOPE_FEATURES, STATISTIC_FEATURES

_OCCUPANCY = f"""occupancy AS (
    SELECT w.*, count(s.ts) AS n_samples
    FROM windows w LEFT JOIN samples s ON s.node_id = w.node_id AND {sql.in_window("s.ts")} GROUP BY ALL)"""

WINDOW_SPINE = sql.build_query(sql.SAMPLES, sql.spine(), _OCCUPANCY, "FROM occupancy")

TELEMETRY_WINDOW_STATS = sql.build_query(
    sql.SAMPLES,
    sql.spine(),
    sql.TELEMETRY_STATS,
    f"SELECT node_id, window_start, n_samples, {', '.join(STATISTIC_FEATURES)} FROM stats",
)

TELEMETRY_WINDOW_SLOPES = sql.build_query(
    sql.SAMPLES,
    sql.spine(),
    sql.TELEMETRY_STATS,
    f"SELECT node_id, window_start, {', '.join(SLOPE_FEATURES)} FROM stats",
)


def _stats_for_grid(size: int, stride: int) -> str:
    return sql.build_query(
        sql.spine(size=size, stride=stride),
        sql.TELEMETRY_STATS,
        f"""SELECT {size} AS size_minutes, {stride} AS stride_minutes, node_id, window_start, n_samples,
               latency_ms_mean, latency_ms_p95, throughput_mbps_mean, packet_loss_pct_mean
        FROM stats""",
    )


WINDOW_STATS_OTHER_GRIDS = sql.build_query(
    sql.SAMPLES,
    " UNION ALL ".join(
        f"FROM ({_stats_for_grid(*grid)})" for grid in ((60, 15), (7, 3), (2, 5))
    ),
)

HOUR_LONG_WINDOW_FEATURES = sql.build_query(
    sql.SAMPLES,
    sql.spine(size=60),
    sql.TELEMETRY_STATS,
    "SELECT * EXCLUDE (window_end) FROM stats",
)

TELEMETRY_SILENCES = sql.build_query(
    sql.SAMPLES,
    sql.TICKETS,
    sql.spine(),
    _OCCUPANCY,
    f"""silent AS (
    SELECT *, {sql.IN_OUTAGE} AS in_outage,
           window_start - to_minutes(row_number() OVER (PARTITION BY node_id ORDER BY window_start)) AS run
    FROM occupancy w WHERE n_samples = 0)""",
    """SELECT node_id, min(window_start) AS first_window, max(window_start) AS last_window, count(*) AS n_windows,
           count(*) FILTER (in_outage) AS n_outage_windows
    FROM silent GROUP BY node_id, run""",
)

IP_NODE_MAP = sql.build_query(
    sql.SAMPLES,
    sql.FLOWS,
    sql.NODE_FLOWS,
    "SELECT address AS src_addr, addr_index, node_id FROM address_map",
)

FLOW_WINDOW_FEATURES = sql.build_query(
    sql.SAMPLES, sql.FLOWS, sql.NODE_FLOWS, sql.spine(), sql.TRAFFIC, "FROM traffic"
)

FLOW_FEATURES_BY_ADDRESS = sql.build_query(
    sql.FLOWS,
    sql.ADDRESS_FLOWS,
    sql.spine("node_flows", "start_time"),
    sql.TRAFFIC,
    "SELECT node_id AS src_addr, * EXCLUDE (node_id) FROM traffic",
)

REGION_ONEHOT = sql.build_query(
    sql.SAMPLES,
    "nodes AS (SELECT DISTINCT node_id FROM samples)",
    sql.located("nodes"),
    """SELECT node_id, region, (list_position(regions, region) - 1)::INT AS slot, 'region_' || region AS feature,
           [other = region FOR other IN regions] AS flags
    FROM (SELECT *, (SELECT list_sort(list(DISTINCT region)) FROM located) AS regions FROM located)""",
)

FEATURES_LATE_UPSERT = sql.build_query(
    sql.SAMPLES,
    sql.spine(),
    sql.TELEMETRY_STATS,
    f"""SELECT * EXCLUDE (window_end),
           (SELECT date_trunc('hour', max(landed_at)) FROM samples s
            WHERE s.node_id = w.node_id AND {sql.in_window("s.ts")}) AS last_delivery
    FROM features w""",
)

_FAILURES = (
    "bgp_down",
    "bgp_clear",
    "link_down",
    "port_flap",
    "ospf_down",
    "congestion",
    "cpu_spike",
)

SYSLOG_WINDOW_FEATURES = sql.build_query(
    sql.SAMPLES,
    sql.EVENTS,
    sql.windows_containing(bounded=True),
    f"""SELECT w.node_id, w.window_start, count(e.ts) AS log_count,
           count(*) FILTER (severity IN ('CRIT', 'ERR', 'ERROR')) AS log_error_count,
           {sql.format_each("count(*) FILTER (event_type = upper(replace('{0}', '_', ' '))) AS log_{0}", _FAILURES)},
           (epoch_us(w.window_start) - (SELECT max(epoch_us(c.ts)) FROM critical c
                                        WHERE c.node_id = w.node_id AND c.ts < w.window_start)) / 1e6
               AS since_critical_s
    FROM windows w LEFT JOIN log_events e ON e.node_id = w.node_id AND {sql.in_window("e.ts")}
    GROUP BY w.node_id, w.window_start""",
)
