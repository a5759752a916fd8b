"""Column names and table schemas shared across jobs."""

METRICS = (
    "cpu_pct",
    "latency_ms",
    "throughput_mbps",
    "packet_loss_pct",
    "mem_pct",
    "if_errors",
)
TRENDED_METRICS = ("cpu_pct", "latency_ms", "throughput_mbps")

STATISTIC_FEATURES = tuple(
    f"{metric}_{statistic}"
    for metric in METRICS
    for statistic in ("mean", "std", "min", "max", "p95")
)
SLOPE_FEATURES = tuple(f"{metric}_slope" for metric in TRENDED_METRICS)
TELEMETRY_FEATURES = STATISTIC_FEATURES + SLOPE_FEATURES
FLOW_FEATURES = (
    "flow_count",
    "flow_botnet_count",
    "flow_botnet_frac",
    "flow_bytes_sum",
    "flow_pkts_sum",
    "flow_dur_mean",
)

WINDOW_KEY = ("node_id", "window_start")
LABEL = "crisis"
# Partition column for stored datasets: the UTC date of the window start.
WINDOW_DAY = "window_day"
# Partition column for interim tables: the UTC date of the event time.
EVENT_DAY = "event_day"

# Placeholder for a null hostname or source address, so that such rows still form one group.
MISSING_ID = "nan"


def double_fields_ddl(names: tuple[str, ...]) -> str:
    """Return a DDL schema string that declares each named column as a double."""
    return ", ".join(f"{name} double" for name in names)


# Schemas of the raw feeds written by the collector. ``landed_at`` is the arrival time of the row's file.
LANDED_SCHEMAS = {
    "telemetry": f"node_id string, ts string, {double_fields_ddl(METRICS)}, landed_at timestamp",
    "flow_lines": "line_no bigint, raw_line string, landed_at timestamp",
    "syslog_lines": "line_no bigint, raw_line string, landed_at timestamp",
    "outages": "node_id string, start_ts string, end_ts string, cause string, landed_at timestamp",
}
