"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each landed table is available as a view of the same name."""

from faultcast.schema import FLOW_FEATURES, METRICS, TELEMETRY_FEATURES, TRENDED_METRICS

REGIONS = ("central", "east", "isles", "north", "unknown", "west")
MODEL_FEATURES = (
    *TELEMETRY_FEATURES,
    *FLOW_FEATURES,
    *[f"region_{region}" for region in REGIONS],
)


def build_query(*parts: str) -> str:
    """Build a query from one or more CTEs followed by the final SELECT."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def format_each(template: str, names: tuple[str, ...]) -> str:
    return ", ".join(template.format(name) for name in names)


def parse_timestamp(expr: str) -> str:
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
    pattern = (
        r"\d{4}(-\d\d-|/\d\d/)\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        + offset_pattern
    )
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' THEN
        try_cast(replace(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', ''), '/', '-') AS TIMESTAMP)
        - to_minutes(CASE {expr}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
                     * coalesce(60 * try_cast({expr}[-5:-4] AS INT) + try_cast({expr}[-2:] AS INT), 0)) END"""


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_number(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


def parse_epoch(column: str) -> str:
    max_epoch = f"max({column}) OVER ()"
    nanos = f"""({column}::HUGEINT * CASE WHEN {max_epoch} >= {10**18} THEN 1 WHEN {max_epoch} >= {10**15} THEN {10**3}
                                         WHEN {max_epoch} >= {10**12} THEN {10**6} ELSE {10**9} END)"""
    micros = f"({nanos} // 1000 - ({nanos} % 1000 < 0)::INT)"
    return f"""CASE WHEN {micros} BETWEEN epoch_us(TIMESTAMP '0001-01-01')
        AND epoch_us(TIMESTAMP '9999-12-31 23:59:59.999999') THEN make_timestamp({micros}::BIGINT) END"""


def robust_scale(expr: str) -> str:
    low, high = (f"quantile_cont({expr}, {level}) OVER ()" for level in (0.01, 0.99))
    scaled = f"CASE WHEN {high} > {low} THEN 100 * ({expr} - {low}) / ({high} - {low}) ELSE {expr} END"
    return f"CASE WHEN {expr} IS NOT NULL THEN greatest(0, least(100, {scaled})) END"


def in_window(time_col: str) -> str:
    return f"{time_col} >= w.window_start AND {time_col} < w.window_end"


def spine(
    table: str = "samples", time_col: str = "ts", size: int = 5, stride: int = 1
) -> str:
    """Build the ``windows`` CTE with each node's window spine.

    Window starts run from the node's first timestamp, floored to the stride, to strictly before its last.
    """
    return f"""windows AS (
    SELECT node_id, window_start, window_start + INTERVAL {size} MINUTE AS window_end
    FROM (SELECT node_id, unnest(range(time_bucket(INTERVAL {stride} MINUTE, min({time_col}), TIMESTAMP '1970-01-01'),
                                       max({time_col}), INTERVAL {stride} MINUTE)) AS window_start
          FROM {table} GROUP BY node_id))"""


def windows_containing(
    table: str = "samples", time_col: str = "ts", bounded: bool = False
) -> str:
    """Build the ``windows`` CTE with the five sliding windows that contain each row.

    If ``bounded``, keep only the windows on the node's spine.
    """
    return f"""windows AS (
    SELECT DISTINCT node_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end
    FROM (SELECT node_id, date_trunc('minute', {time_col}) - to_minutes(unnest(range(5))) AS window_start FROM {table})
    JOIN (SELECT node_id, min({time_col}) AS earliest, max({time_col}) AS latest FROM {table} GROUP BY node_id) USING (node_id)
    WHERE NOT {bounded} OR (window_start >= date_trunc('minute', earliest) AND window_start < latest))"""


def metric_rule(reference_table: str) -> tuple[str, str]:
    """Return the slow and lossy predicates, with quantile thresholds computed from ``reference_table``."""
    is_slow = f"""(latency_ms_p95 >= (SELECT quantile_cont(latency_ms_p95, 0.95) FROM {reference_table}) - 1e-9
        AND throughput_mbps_mean <= (SELECT quantile_cont(throughput_mbps_mean, 0.10) FROM {reference_table}) + 1e-9)"""
    return (
        is_slow,
        f"packet_loss_pct_mean >= (SELECT quantile_cont(packet_loss_pct_mean, 0.95) FROM {reference_table}) - 1e-9",
    )


def burst_rule(reference_table: str) -> str:
    return f"(flow_botnet_frac >= 0.5 AND flow_count >= (SELECT quantile_cont(flow_count, 0.90) FROM {reference_table}) - 1e-9)"


TYPED_TELEMETRY = f"""typed AS (
    SELECT node_id, {parse_timestamp("telemetry.ts")} AS ts, {format_each(finite_or_null("{0}") + " AS {0}", METRICS)},
           make_timestamp(epoch_us(landed_at)) AS landed_at
    FROM telemetry)"""

SAMPLES = f"{TYPED_TELEMETRY}, samples AS (FROM typed WHERE node_id IS NOT NULL AND ts IS NOT NULL)"

FLOWS = f"""flows AS (
    SELECT *, coalesce(src_addr, 'nan') AS address FROM (
        SELECT line_no, {parse_timestamp("f[1]")} AS start_time, coalesce({parse_number("f[2]")}, 0) AS dur,
               f[3] AS proto, f[4] AS src_addr, f[5] AS src_port, f[6] AS direction, f[7] AS dst_addr,
               f[8] AS dst_port, f[9] AS conn_state, f[10] AS src_tos, f[11] AS dst_tos,
               coalesce({parse_number("f[12]")}, 0) AS tot_pkts, coalesce({parse_number("f[13]")}, 0) AS tot_bytes,
               coalesce({parse_number("f[14]")}, 0) AS src_bytes, f[15] AS flow_label,
               coalesce(f[15] ILIKE '%botnet%', false)::INT AS is_botnet
        FROM (SELECT line_no, [nullif(part, '') FOR part IN string_split(split_part(raw_line, '#', 1), ',')] AS f
              FROM flow_lines))
    WHERE start_time IS NOT NULL)"""

LOG_LINE = r"""'(?s)^[\s\v]*([^\s\v]+)[\s\v]+node=([^\s\v]+)[\s\v]+severity=([^\s\v]+)[\s\v]+msg="(.*)"[\s\v]*$'"""

EVENTS = rf"""log_events AS (
    FROM (
        SELECT line_no, {parse_timestamp("part.t")} AS ts, part.n AS node_id, upper(part.s) AS severity, part.m AS message,
               coalesce(nullif(regexp_extract(upper(part.m), replace(
                   'BGP DOWN|BGP CLEAR|LINK DOWN|PORT FLAP|OSPF DOWN|CONGESTION|CPU SPIKE', ' ', '[\s\v]+'
               )), ''), 'OTHER') AS event_type
        FROM (SELECT line_no, regexp_extract(raw_line, {LOG_LINE}, ['t', 'n', 's', 'm']) AS part FROM syslog_lines))
    WHERE ts IS NOT NULL),
critical AS (
    FROM log_events WHERE severity IN ('CRIT', 'ERR', 'ERROR')
    AND event_type IN ('BGP DOWN', 'BGP CLEAR', 'LINK DOWN', 'PORT FLAP', 'OSPF DOWN', 'CONGESTION', 'CPU SPIKE'))"""

TICKETS = f"""tickets AS (
    FROM (SELECT node_id, {parse_timestamp("outages.start_ts")} AS start_ts, {parse_timestamp("outages.end_ts")} AS end_ts, cause,
                 make_timestamp(epoch_us(landed_at)) AS landed_at
          FROM outages)
    WHERE node_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL)"""

OVERLAPS = (
    "t.node_id = w.node_id AND t.start_ts < w.window_end AND t.end_ts > w.window_start"
)
IN_OUTAGE = f"EXISTS (FROM tickets t WHERE {OVERLAPS})"
HAS_CRITICAL = (
    f"EXISTS (FROM critical c WHERE c.node_id = w.node_id AND {in_window('c.ts')})"
)

_STATISTICS = """avg({0}) AS {0}_mean, stddev_pop({0}) AS {0}_std, min({0}) AS {0}_min, max({0}) AS {0}_max,
    quantile_cont({0}, 0.95) AS {0}_p95"""
_SLOPE = """CASE WHEN count({0}) = count(*) AND min(s.ts) < max(s.ts)
    THEN regr_slope({0}, epoch_us(s.ts - w.window_start) / 1e6) ELSE 0 END AS {0}_slope"""

# Requires ``windows`` and ``samples``. Defines ``stats`` and ``features`` (null features filled with 0).
TELEMETRY_STATS = f"""stats AS (
    SELECT w.node_id, w.window_start, w.window_end, count(*) AS n_samples,
           {format_each(_STATISTICS, METRICS)}, {format_each(_SLOPE, TRENDED_METRICS)}
    FROM windows w JOIN samples s ON s.node_id = w.node_id AND {in_window("s.ts")}
    GROUP BY w.node_id, w.window_start, w.window_end),
features AS (SELECT * REPLACE ({format_each("coalesce({0}, 0) AS {0}", TELEMETRY_FEATURES)}) FROM stats)"""

# Requires ``flows`` and ``samples``. Defines ``address_map`` and ``node_flows`` (flows with their assigned node).
NODE_FLOWS = """nodes AS (
    SELECT node_id, row_number() OVER (ORDER BY node_id) - 1 AS turn FROM (SELECT DISTINCT node_id FROM samples)),
address_map AS (
    SELECT address, addr_index, coalesce(node_id, address) AS node_id
    FROM (SELECT *, addr_index % nullif((SELECT count(*) FROM nodes), 0) AS turn
          FROM (SELECT address, row_number() OVER (ORDER BY address) - 1 AS addr_index
                FROM (SELECT DISTINCT address FROM flows)))
    LEFT JOIN nodes USING (turn)),
node_flows AS (FROM flows JOIN address_map USING (address))"""

ADDRESS_FLOWS = "node_flows AS (SELECT *, address AS node_id FROM flows)"

# Requires ``windows`` and ``node_flows``.
TRAFFIC = f"""traffic AS (
    SELECT w.node_id, w.window_start, count(*) AS flow_count, sum(is_botnet)::BIGINT AS flow_botnet_count,
           avg(is_botnet) AS flow_botnet_frac, sum(tot_bytes) AS flow_bytes_sum, sum(tot_pkts) AS flow_pkts_sum,
           avg(dur) AS flow_dur_mean
    FROM windows w JOIN node_flows f ON f.node_id = w.node_id AND {in_window("f.start_time")}
    GROUP BY w.node_id, w.window_start)"""

# Requires ``samples``. Defines ``fused``: all 39 features for each window that contains samples.
FUSED = f"""{FLOWS}, {windows_containing(bounded=True)}, {TELEMETRY_STATS}, {NODE_FLOWS}, {TRAFFIC},
fused AS (
    SELECT features.*, {format_each("coalesce({0}, 0)::DOUBLE AS {0}", FLOW_FEATURES)}
    FROM features LEFT JOIN traffic USING (node_id, window_start))"""


def located(table: str) -> str:
    """Build the ``located`` CTE, which adds the region, its one-hot indicators and a row number.

    A node with several ``node_sites`` entries has its rows repeated once per entry.
    """
    return f"""located AS MATERIALIZED (
    SELECT *, {format_each("region = '{0}' AS region_{0}", REGIONS)}, row_number() OVER () AS row_no
    FROM (SELECT {table}.*, coalesce(node_sites.region, 'unknown') AS region
          FROM {table} LEFT JOIN node_sites USING (node_id)))"""


HISTORY = f"""history AS (
    SELECT * REPLACE (make_timestamp(epoch_us(window_start)) AS window_start),
           make_timestamp(epoch_us(window_start))::DATE AS window_day,
           coalesce({format_each("CASE WHEN region_{0} THEN '{0}' END", REGIONS)}) AS region
    FROM window_history)"""

FEATURE_VECTOR = f"[{format_each('{0}::DOUBLE', MODEL_FEATURES)}]"


def split_by_time(
    table: str = "history", test_tenths: int = 3, validation_tenths: int = 2
) -> str:
    """Build the ``divided`` CTE, which adds a chronological train/validation/test split.

    With fewer than ten distinct window starts, only ``test`` is meaningful.
    """
    return f"""divided AS (
    SELECT *, CASE WHEN age <= greatest(1, n_times * {test_tenths} // 10) THEN 'test'
                   WHEN age <= greatest(1, n_times * {test_tenths} // 10)
                             + greatest(1, n_times * {validation_tenths} // 10) THEN 'validation'
                   ELSE 'train' END AS split
    FROM (SELECT *, dense_rank() OVER (ORDER BY window_start DESC) AS age,
                 (SELECT count(DISTINCT window_start) FROM {table}) AS n_times
          FROM {table}))"""


def _forward(model: str, num_layers: int, table: str, kept: str = "true") -> str:
    """Build the forward-pass CTEs, from ``<model>_0`` (scaled inputs) to ``<model>_<num_layers>`` (outputs)."""
    ctes = [f"""{model}_inputs AS (
    SELECT unnest(feature_cols) AS feature, unnest(scaler_mean) AS mean, unnest(scaler_scale) AS scale,
           generate_subscripts(feature_cols, 1) AS slot
    FROM saved_models WHERE model_name = '{model}'),
{model}_0 AS (
    SELECT row_no, list(CASE WHEN {kept} THEN (value - mean) / scale ELSE 0 END ORDER BY slot) AS x
    FROM (SELECT *, unnest({list(MODEL_FEATURES)}) AS feature, unnest({FEATURE_VECTOR}) AS value FROM {table})
    JOIN {model}_inputs USING (feature) GROUP BY row_no)"""]
    for layer in range(1, num_layers + 1):
        ctes.append(f"""{model}_{layer} AS (
    SELECT row_no, list(greatest(b + list_inner_product(w, x), CASE WHEN relu THEN 0 END) ORDER BY unit) AS x
    FROM {model}_{layer - 1}
    JOIN (SELECT unnest(layers[{layer}].weight) AS w, unnest(layers[{layer}].bias) AS b, layers[{layer}].relu AS relu,
                 generate_subscripts(layers[{layer}].bias, 1) AS unit
          FROM saved_models WHERE model_name = '{model}') ON len(w) = len(x)
    GROUP BY row_no)""")
    return ",\n".join(ctes)


def classifier_scores(table: str, kept: str = "true") -> str:
    """Build the ``classified`` CTE, which adds the logit, probability and rounded score.

    Scaled inputs that do not satisfy the ``kept`` predicate are set to 0.
    """
    return f"""{_forward("classifier", 3, table, kept)},
classified AS (
    SELECT {table}.*, x[1] AS logit, 1 / (1 + exp(least(-logit, 700))) AS probability, round(probability, 9) AS score
    FROM {table} JOIN classifier_3 USING (row_no))"""


def reconstruction_errors(table: str) -> str:
    """Build the ``reconstructed`` CTE, which adds per-feature squared errors and their mean, the anomaly score."""
    return f"""{_forward("autoencoder", 6, table)},
reconstructed AS (
    SELECT {table}.*, [(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(given.x, made.x)] AS errors,
           list_avg(errors) AS anomaly_score
    FROM {table} JOIN autoencoder_0 given USING (row_no) JOIN autoencoder_6 made USING (row_no))"""


def risks(table: str, scale: str = "OVER ()") -> str:
    """Build the ``risks`` CTE, which adds the supervised, unsupervised and final risk scores.

    ``scale`` is the window clause used to min-max normalize the anomaly score.
    """
    low, high = (f"{agg_func}(r.anomaly_score) {scale}" for agg_func in ("min", "max"))
    return f"""{classifier_scores(table)}, {reconstruction_errors(table)},
risks AS (
    SELECT {table}.*, coalesce(c.probability, 0) AS risk_supervised,
           coalesce((r.anomaly_score - {low}) / ({high} - {low} + 1e-9), 0) AS risk_unsupervised,
           (risk_supervised + risk_unsupervised) / 2 AS risk_final
    FROM {table} LEFT JOIN classified c USING (row_no) LEFT JOIN reconstructed r USING (row_no))"""
