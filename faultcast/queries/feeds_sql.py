"""The feed queries in DuckDB SQL."""

from faultcast.queries import common_sql as sql
from faultcast.schema import METRICS

TELEMETRY_CLEAN = sql.build_query(
    sql.TYPED_TELEMETRY, "FROM typed WHERE ts IS NOT NULL"
)

FLOWS_PARSE = sql.build_query(sql.FLOWS, "SELECT * EXCLUDE (address) FROM flows")

FLOWS_FIRST_ROWS = sql.build_query(
    sql.FLOWS,
    r"""records AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) AS record_no
    FROM flow_lines WHERE regexp_matches(split_part(raw_line, '#', 1), '[^\s\v]'))""",
    """SELECT line_no, record_no, start_time, src_addr, tot_bytes, is_botnet
    FROM records JOIN flows USING (line_no) WHERE record_no <= 200000""",
)

SYSLOG_PARSE = sql.build_query(sql.EVENTS, "FROM log_events")

INGEST_REJECTS = sql.build_query(
    sql.TYPED_TELEMETRY,
    sql.FLOWS,
    sql.EVENTS,
    rf"""verdicts AS (
    SELECT 'telemetry' AS source, CASE WHEN ts IS NULL THEN 'bad_time' WHEN node_id IS NULL THEN 'no_node' END AS reason
    FROM typed
    UNION ALL
    SELECT 'flows', CASE WHEN regexp_full_match(split_part(raw_line, '#', 1), '[\s\v]*') THEN 'blank'
                         WHEN line_no NOT IN (SELECT line_no FROM flows) THEN 'bad_time' END
    FROM flow_lines
    UNION ALL
    SELECT 'syslog', CASE WHEN regexp_full_match(raw_line, '[\s\v]*') THEN 'blank'
                          WHEN NOT regexp_matches(raw_line, {sql.LOG_LINE}) THEN 'malformed'
                          WHEN line_no NOT IN (SELECT line_no FROM log_events) THEN 'bad_time' END
    FROM syslog_lines
    UNION ALL
    SELECT 'outages', CASE WHEN {sql.parse_timestamp("start_ts")} IS NULL OR {sql.parse_timestamp("end_ts")} IS NULL THEN 'bad_time'
                           WHEN node_id IS NULL THEN 'no_node' END
    FROM outages)""",
    """SELECT source, reason, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM verdicts GROUP BY source, reason QUALIFY reason IS NOT NULL""",
)

TELEMETRY_QUALITY_BY_NODE = sql.build_query(
    sql.TYPED_TELEMETRY,
    f"""SELECT node_id, count(*) AS n_rows, count(*) - count(ts) AS n_bad_time,
           count(ts) - count(DISTINCT ts) AS n_repeated,
           count(ts) FILTER (list_count([{", ".join(METRICS)}]) < 6) AS n_incomplete,
           min(ts) AS first_ts, max(ts) AS last_ts, max(epoch_us(landed_at) - epoch_us(ts)) / 1e6 AS max_delay_s
    FROM typed WHERE node_id IS NOT NULL GROUP BY node_id""",
)

EPOCH_UNIT_INFER = f"""
    SELECT row_no, {sql.parse_epoch("collect_time")} AS collect_ts, {sql.parse_epoch("boot_time")} AS boot_ts,
           {sql.parse_epoch("sent_epoch")} AS sent_ts, {sql.parse_epoch("stored_epoch")} AS stored_ts
    FROM device_export"""

ROBUST_SCALE = sql.build_query(
    f"""readings AS (
    SELECT row_no, {sql.finite_or_null("cpu_load")} AS cpu, mem_used_kb::DOUBLE AS mem, {sql.parse_number("rtt_us")} AS rtt,
           in_drops::DOUBLE AS drops, crc_count::DOUBLE AS crc
    FROM device_export)""",
    f"""SELECT row_no, {sql.format_each(sql.robust_scale("{0}") + " AS {0}_scaled", ("cpu", "mem", "rtt", "drops", "crc"))}
    FROM readings""",
)

COUNTER_RATE_PER_SECOND = sql.build_query(
    f"""polls AS (
    SELECT row_no, coalesce(hostname, 'nan') AS node_id, {sql.parse_epoch("collect_time")} AS ts,
           out_bytes::HUGEINT AS bytes
    FROM device_export)""",
    """SELECT row_no, node_id, ts, (epoch_us(ts) - epoch_us(lag(ts) OVER in_time)) / 1e6 AS elapsed_s,
           greatest(bytes - lag(bytes) OVER in_time, 0)::DOUBLE AS bytes_delta,
           CASE WHEN elapsed_s > 0 THEN 8e-6 * bytes_delta / elapsed_s ELSE 0 END AS throughput_mbps
    FROM polls WHERE ts IS NOT NULL WINDOW in_time AS (PARTITION BY node_id ORDER BY ts, row_no)""",
)
