"""Small landing tables covering edge cases. All data is synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from faultcast.queries.common_sql import MODEL_FEATURES, REGIONS
from faultcast.schema import METRICS

# Start twenty minutes before midnight so that the rows cross both an hour and a day boundary.
START = datetime(2024, 3, 30, 23, 40, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

EDGE_CASE_IDS = (
    "A",
    "a ",
    "",
    "nan",
    'comma,"quote"',
    "line\nbreak",
    "back\\slash",
    "�",
    "\U0001f600",
)
TIMESTAMP_VARIANTS = (
    "2024-03-30T23:45:00Z",
    "2024/03/30 23:45:00",
    "2024-03-31T05:15:00.0+05:30",
    "2024-03-30T18:46:00.25-05:00",
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "1711842000",
    "2024-02-30T10:00:00Z",
    "2024-03-30T24:00:00",
    "2024-03-30T23:45:60",
    "2024-03-30T23:45",
    "2024-03/30 23:45:00",
    " 2024-03-30T23:45:00Z",
    "2024-03-30T23:45:00z",
    "2024-03-30T23:45:00.1234567Z",
    "2024-03-30T23:45:00+0100",
    "0000-01-01T00:00:00Z",
)

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
TELEMETRY_SCHEMA = pa.schema(
    {
        "node_id": pa.string(),
        "ts": pa.string(),
        **dict.fromkeys(METRICS, pa.float64()),
        "landed_at": TIMESTAMP_TYPE,
    }
)
LINES_SCHEMA = pa.schema(
    {"line_no": pa.int64(), "raw_line": pa.string(), "landed_at": TIMESTAMP_TYPE}
)
TICKETS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("node_id", "start_ts", "end_ts", "cause"), pa.string()),
        "landed_at": TIMESTAMP_TYPE,
    }
)
SITES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("node_id", "site_id", "region"), pa.string()),
        "lat": pa.float64(),
        "lon": pa.float64(),
    }
)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def format_timestamp(minutes: float) -> str:
    return at(minutes).isoformat()


def table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_flow_line(
    minutes: float, address: str, label: str = "web", size: str = "100"
) -> str:
    return f"{at(minutes):%Y/%m/%d %H:%M:%S.%f},1.5,tcp,{address},0x50, ->,192.0.2.9,443,FIN,0,0,4,{size},60,{label}"


def make_log_line(
    minutes: float, node: str, message: str = "LINK DOWN", severity: str = "CRIT"
) -> str:
    return (
        f'{format_timestamp(minutes)} node={node} severity={severity} msg="{message}"'
    )


def make_lines_table(lines: list[str]) -> pa.Table:
    return table(
        LINES_SCHEMA,
        [(3 * i + 1, line, at(i * 7 % 50)) for i, line in enumerate(lines)][::-1],
    )


def _make_telemetry(rng: np.random.Generator) -> pa.Table:
    rows = []

    def add_sample(
        node: str | None,
        ts: float | str | None,
        landed_at: float | None = None,
        **overrides: float | None,
    ):
        readings = (
            dict(zip(METRICS, rng.gamma(2, 10, 6).round(1).tolist(), strict=True))
            | overrides
        )
        landed_at = ts + 1 if landed_at is None else landed_at
        rows.append(
            (
                node,
                format_timestamp(ts) if isinstance(ts, int | float) else ts,
                *readings.values(),
                at(landed_at),
            )
        )

    for minute in (*range(0, 12), *range(30, 41), 47):
        add_sample("a", minute, if_errors=0.0)
    for minute in rng.uniform(14, 26, 90).round(3).tolist():
        add_sample("busy", minute, packet_loss_pct=float(rng.choice([0, 0, 0, 0.5, 7])))
    for node in EDGE_CASE_IDS:
        for minute in (2.5, 4, 21.25):
            add_sample(node, minute)
    for minute, value in enumerate(
        (NAN, INF, -INF, None, -1.0, 255.0, 3.0, 3.0, 3.0, 3.0, 3.0, 3.0)
    ):
        add_sample(
            "flaky", minute + 0.5, cpu_pct=value, mem_pct=None, throughput_mbps=0.1
        )
    for ts in INVALID_TIMESTAMPS:
        add_sample("a", ts, landed_at=3)
        add_sample("clockless", ts, landed_at=3)
    for ts_variant in TIMESTAMP_VARIANTS:
        add_sample("zones", ts_variant, landed_at=7)
    for ts in (
        "1969-12-31T23:57:30Z",
        "1969-12-31T23:59:59.999999Z",
        "1970-01-01T00:01:00Z",
    ):
        add_sample("ancient", ts, landed_at=0)
    add_sample("on-the-minute", 10)
    add_sample("on-the-minute", 10)
    add_sample("once", 10.5, latency_ms=None)
    add_sample(None, 10)
    add_sample("ahead", 75.5, landed_at=1)
    # Later arrivals extend this node's event-time range in both directions, each across an hour boundary.
    add_sample("moving", 20, landed_at=10)
    add_sample("moving", -70, landed_at=30)
    add_sample("moving", 95, landed_at=100)
    add_sample("a", 3.5, landed_at=17)
    add_sample("a", 5.5, landed_at=90)
    return table(TELEMETRY_SCHEMA, rows + rows[5:9])


def _make_flow_lines(rng: np.random.Generator) -> pa.Table:
    addresses = ["10.0.0.1"] * 12 + [f"10.0.0.{host}" for host in range(2, 24)]
    addresses += ["2001:db8::1", " 10.0.0.1", "", "nan"]
    labels = ["web", "web", "From-BotNet-V4", "BOTNET", "", "web#botnet"]
    minutes = rng.uniform(-3, 30, 220)
    lines = [
        make_flow_line(minute, rng.choice(addresses), rng.choice(labels))
        for minute in minutes
    ]
    sizes = (
        "",
        "?",
        " 64 ",
        "1.5e3",
        "-1",
        "+.5",
        "7.",
        "12d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "5368709120",
    )
    lines += [make_flow_line(3, "10.0.0.2", size=size) for size in sizes]
    lines += [f"{ts},1,udp,10.9.9.9" for ts in INVALID_TIMESTAMPS]
    lines += [
        "",
        " \t",
        "# a comment",
        "StartTime,Dur,Proto",
        format_timestamp(4),
        make_flow_line(4, "10.0.0.3") + ",extra,botnet",
    ]
    return make_lines_table(lines + lines[:3])


def _make_syslog_lines() -> pa.Table:
    lines = [
        make_log_line(minute, "busy", "port flap on 3")
        for minute in np.arange(15, 17, 0.1)
    ]
    lines += [
        make_log_line(2, "a", "uplink downed", "err"),
        make_log_line(12, "a", 'said "CONGESTION" before bgp down', "Error"),
        make_log_line(7, "a", "BGP CLEAR"),
        make_log_line(17.0000001, "a", "cpu spike again"),
        make_log_line(33, "a", "BGP  DOWN then LINK DOWN"),
        make_log_line(34, "a", "OSPF\tDOWN"),
        make_log_line(35, "a", "BGP session down"),
        make_log_line(36, "a", "LINK DOWN", "WARNING"),
        make_log_line(37, "a", ""),
        make_log_line(3, "stranger"),
        "\t " + make_log_line(21, "A").replace(" node", " \t node") + " \v",
        make_log_line(4, "a") + " trailing",
        make_log_line(4, "a").replace("node=", "NODE="),
        make_log_line(4, ""),
        f'{format_timestamp(4)} node=a severity=CRIT msg="',
        f"{format_timestamp(4)} node=a severity=CRIT msg=LINK DOWN",
        'soon node=a severity=CRIT msg="LINK DOWN"',
        "",
        " \t",
    ]
    return make_lines_table(lines + lines[:2])


def _make_outages() -> pa.Table:
    intervals = [
        ("a", 5, 6, "congestion", 10),
        ("a", 5, 6, "Congestion", 30),
        ("a", 9.5, 9.5, None, 30),
        ("a", 14, 24.5, "power", 90),
        ("a", 38, 36, "reversed", 10),
        ("a", 46, 31, "reversed", 10),
        ("A", -9000, 3, "power", 10),
        ("moving", -30, 39_000_000, "power", 30),
        ("line\nbreak", 0, 5, 'note: "wet",\nsecond line', 10),
        ("", 0, 4, "", 10),
        ("stranger", 0, 30, "power", 10),
        (None, 0, 30, "power", 10),
        *[
            (
                "busy",
                15 + step / 4,
                15.6 + step / 4 + step % 3,
                ["flap", None][step % 2],
                30,
            )
            for step in range(20)
        ],
    ]
    rows = [
        (node, format_timestamp(start), format_timestamp(end), cause, at(landed_at))
        for node, start, end, cause, landed_at in intervals
    ]
    rows += [
        ("flaky", format_timestamp(0), None, "open", at(10)),
        ("flaky", "soon", format_timestamp(9), "untimed", at(10)),
    ]
    return table(TICKETS_SCHEMA, rows)


def _make_node_sites() -> pa.Table:
    node_regions = [
        ("a", "north"),
        ("a", "north"),
        ("A", "North"),
        ("busy", "west"),
        ("busy", "west "),
        ("", ""),
    ]
    node_regions += [
        ("flaky", None),
        ("zones", "sørøy.`x`"),
        ("stranger", "moon"),
        (None, "east"),
    ]
    return table(
        SITES_SCHEMA,
        [(node, "site", region, 1.5, None) for node, region in node_regions],
    )


def _make_device_export(rng: np.random.Generator) -> pa.Table:
    n = 120

    def inject_nulls(values: np.ndarray) -> list:
        return [None if rng.random() < 0.08 else value for value in values.tolist()]

    seconds = int(START.timestamp()) + np.arange(n) * 13 + rng.integers(-40, 40, n)
    seconds[50:53] = seconds[50]
    octets = np.cumsum(rng.integers(0, 10**7, n)) % (2 * 10**8) + 2**60
    columns = {
        "row_no": np.arange(n) * 2 + 1,
        "platform": ["box"] * n,
        "collect_time": [
            -1,
            1_711_842_000_123,
            *inject_nulls(seconds[2:] * 10**9 + 999_999_999),
        ],
        "hostname": inject_nulls(
            rng.choice(["hub", "hub", "hub", "Hub", "edge", "nan", ""], n)
        ),
        "boot_time": [
            999_999_999_999,
            -70_000_000_000,
            253_402_300_799,
            *inject_nulls(seconds[3:]),
        ],
        "sent_epoch": [-(2**63), *inject_nulls(seconds[1:] * 1000 + 1)],
        "stored_epoch": pa.nulls(n, pa.int64()),
        "proc_count": rng.integers(100, 200, n),
        "cpu_load": [NAN, INF, 1e9, *inject_nulls(rng.gamma(2, 1, n - 3))],
        "mem_used_kb": inject_nulls(np.full(n, 4096)),
        "rtt_us": [
            "timeout",
            " 9100 ",
            "1.2e4",
            "",
            *inject_nulls(rng.integers(5000, 20000, n - 4).astype(str)),
        ],
        "mgmt_octets": rng.integers(0, 10**6, n),
        "out_bytes": inject_nulls(octets),
        "out_pkts": inject_nulls(octets // 900),
        "in_drops": inject_nulls(rng.poisson(1, n)),
        "crc_count": [7] + [0] * (n - 1),
        "in_errors": ["-", "2.5", *inject_nulls(rng.poisson(1, n - 2).astype(str))],
    }
    return pa.table(columns).take(rng.permutation(n))


def history(n_rows: int = 260, n_timestamps: int = 90, seed: int = 3) -> pa.Table:
    """Generate labelled windows spanning three days, with duplicate keys, many ties and a constant feature."""
    rng = np.random.default_rng(seed)
    steps = rng.integers(0, n_timestamps, n_rows)
    crisis = ((steps % 17 < 4) ^ (rng.random(n_rows) < 0.05)).astype(np.int32)
    region = rng.choice(REGIONS[:5], n_rows, p=[0.5, 0.3, 0.01, 0.09, 0.1])
    columns = {
        "row_no": rng.permutation(n_rows) * 3,
        "node_id": rng.choice(["a"] * 12 + list(EDGE_CASE_IDS), n_rows).tolist(),
        "window_start": pa.array(
            [at(step + 1440 * (step > 60)) for step in steps.tolist()], TIMESTAMP_TYPE
        ),
    }
    for i, name in enumerate(MODEL_FEATURES[:39]):
        columns[name] = (rng.normal(10, 2, n_rows) + crisis * (i % 5 - 2)).round(i % 3)
    columns["cpu_pct_min"] = np.full(n_rows, 0.1)
    columns["cpu_pct_p95"] = columns["cpu_pct_max"] ** 3
    columns["flow_botnet_count"] = np.where(
        rng.random(n_rows) < 0.95, rng.choice([0.0, -0.0], n_rows), 4.0
    )
    columns["flow_count"] = rng.poisson(1.5, n_rows).astype(float)
    columns |= {f"region_{name}": region == name for name in REGIONS}
    windows = pa.table({**columns, "crisis": crisis})
    duplicates = windows.take([0] * 30).set_column(
        0, "row_no", pa.array(np.arange(30) * 3 + 1)
    )
    return pa.concat_tables([windows, duplicates])


def _make_saved_models(rng: np.random.Generator) -> pa.Table:
    def make_model(name: str, layer_sizes: list[int], linear_layers: set[int]) -> dict:
        layers = [
            {
                "weight": rng.normal(0, n_in**-0.5, (n_out, n_in)).tolist(),
                "bias": rng.normal(0, 0.1, n_out).tolist(),
                "relu": i not in linear_layers,
            }
            for i, (n_in, n_out) in enumerate(pairwise(layer_sizes))
        ]
        return {
            "model_name": name,
            "feature_cols": rng.permutation(MODEL_FEATURES).tolist(),
            "scaler_mean": rng.normal(9, 1, 45).tolist(),
            "scaler_scale": rng.uniform(2, 6, 45).tolist(),
            "layers": layers,
        }

    models = [
        make_model("classifier", [45, 12, 8, 1], {2}),
        make_model("autoencoder", [45, 8, 6, 3, 6, 8, 45], {2, 5}),
    ]
    return pa.Table.from_pylist(models)


def tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(11)
    return {
        "telemetry": _make_telemetry(rng),
        "flow_lines": _make_flow_lines(rng),
        "syslog_lines": _make_syslog_lines(),
        "outages": _make_outages(),
        "node_sites": _make_node_sites(),
        "device_export": _make_device_export(rng),
        "window_history": history(),
        "saved_models": _make_saved_models(rng),
    }


def write(output_dir: Path, **overrides: pa.Table) -> str:
    for name, arrow_table in (tables() | overrides).items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
