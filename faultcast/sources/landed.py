"""Parquet tables in the landing directory: the raw feeds, the stored feature table and the saved models."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.times import read_time
from faultcast.schema import METRICS
from faultcast.sources.flows import parse_flows
from faultcast.sources.syslog import parse_syslog
from faultcast.sources.telemetry import samples_of
from faultcast.sources.tickets import outages_of
from faultcast.storage import spool


@dataclass(frozen=True)
class LandedTables:
    """Reader for ``<folder>/<name>.parquet`` tables, in raw or parsed form."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table_name))

    def last_landing(self, *table_names: str) -> int:
        """Return the tables' latest ingestion time in epoch microseconds. Device clock skew does not affect it."""
        landed_at_df = reduce(
            DataFrame.union,
            [self.read(name).select("landed_at") for name in table_names],
        )
        return (
            landed_at_df.select(
                F.max(F.unix_micros(read_time(landed_at_df, "landed_at")))
            ).first()[0]
            or 0
        )

    def samples(self) -> DataFrame:
        return samples_of(self.read("telemetry"))

    def stored_samples(self) -> DataFrame:
        """Materialize :meth:`samples` as Parquet so that repeated scans do not parse them again."""
        return spool(self.samples().selectExpr("node_id", "ts", *METRICS))

    def flows(self) -> DataFrame:
        return parse_flows(self.read("flow_lines"))

    def events(self) -> DataFrame:
        return parse_syslog(self.read("syslog_lines"))

    def outages(self) -> DataFrame:
        return outages_of(self.read("outages"))

    def sites(self) -> DataFrame:
        return self.read("node_sites")

    def history(self) -> DataFrame:
        return self.read("window_history")
