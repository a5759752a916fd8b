"""Tests that day indexes stay in sync with their tables through streaming writes, failures and rollbacks, rereading only changed data."""

from datetime import date

import pytest

from faultcast.functions.times import utc_date
from faultcast.schema import EVENT_DAY
from faultcast.session import create_local_df
from faultcast.sources.files import (
    declare_stream_table,
    read_table,
    overwrite_day_partitions,
    write_table,
)


def polls(spark, *node_hours: tuple[str, int]):
    df = create_local_df(spark, node_hours, "node_id string, hour bigint")
    return df.selectExpr("node_id", "timestamp_seconds(3600 * hour) AS ts").withColumn(
        EVENT_DAY, utc_date("ts")
    )


def test_streaming_and_batch_writers_cannot_overwrite_each_others_tables(
    spark, tmp_path
):
    df = polls(spark, ("a", 1))
    stream_path = f"{tmp_path}/streamed.parquet"
    batch_path = f"{tmp_path}/batch.parquet"
    declare_stream_table(df, stream_path)
    write_table(df, batch_path, [EVENT_DAY])
    with pytest.raises(FileExistsError):
        write_table(df, stream_path, [EVENT_DAY])
    with pytest.raises(FileExistsError):
        overwrite_day_partitions(df, stream_path, EVENT_DAY, ["1970-01-01"])
    with pytest.raises(FileExistsError):
        declare_stream_table(df, batch_path)
    assert (
        read_table(spark, stream_path).count() == 0
        and read_table(spark, batch_path).count() == 1
    )
