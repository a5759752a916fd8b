"""Streaming ingestion of raw files into the interim tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultcast.functions.sql import aggregate
from faultcast.functions.times import utc_date, utc_hour
from faultcast.plans.ingest import PARSERS, TIME_AND_KEY, read_interim
from faultcast.schema import EVENT_DAY
from faultcast.sources.files import declare_stream_table
from faultcast.streaming.job import stream_writer


def start_ingest(
    telemetry: DataFrame,
    flow_lines: DataFrame,
    syslog_lines: DataFrame,
    interim_dir: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Parse the three streams and append their records to the interim tables, partitioned by event date.

    The queries are stateless, so late rows are never dropped. Spark's file sink guarantees exactly-once writes.
    Individual days of the dataset can be built from these tables while the streams are running.
    """

    def start_query(source: str, stream_df: DataFrame) -> StreamingQuery:
        path = f"{interim_dir}/{source}.parquet"
        parsed_df = PARSERS[source](stream_df).withColumn(
            EVENT_DAY, utc_date(TIME_AND_KEY[source][0])
        )
        declare_stream_table(parsed_df, path)
        writer = stream_writer(
            parsed_df, f"{interim_dir}/checkpoints/{source}", trigger_interval
        )
        return writer.start(path, format="parquet", partitionBy=EVENT_DAY)

    return [
        start_query("telemetry", telemetry),
        start_query("flows", flow_lines),
        start_query("syslog", syslog_lines),
    ]


def hourly_volume(spark: SparkSession, interim_dir: str) -> DataFrame:
    """Count rows and distinct keys (nodes or addresses) per interim table and event-time hour."""
    source_dfs = [
        read_interim(spark, interim_dir, source).select(
            F.lit(source).alias("source"),
            utc_hour(time_col).alias("hour_start"),
            F.col(key_col).alias("key"),
        )
        for source, (time_col, key_col) in TIME_AND_KEY.items()
    ]
    agg_exprs = {"n_rows": "count(*)", "distinct_keys": "count(DISTINCT key)"}
    return aggregate(
        reduce(DataFrame.union, source_dfs), ["source", "hour_start"], agg_exprs
    )
