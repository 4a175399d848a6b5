"""The table catalog for one deployment. Stages share data only through these tables."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.names import quoted
from tillflow.schemas import FEEDS, Feed
from tillflow.sources.files import Folder
from tillflow.sources.inputs import input_path
from tillflow.sources.leases import LEASE_SECONDS, exclusive
from tillflow.sources.table import Table
from tillflow.workspace import make_temp_path

_FACT_LAYOUT = {"time_column": "ts", "partition_by": ["txn_type"]}


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to a directory of tables. Every call opens a table's current version."""

    spark: SparkSession
    root: str
    feeds: Sequence[Feed] = FEEDS
    lease: float = LEASE_SECONDS

    @classmethod
    def create(
        cls, spark: SparkSession, data_dir: str = "", *table_names: str
    ) -> "Warehouse":
        """Create a warehouse in the shared directory, seeded with named tables of ``data_dir``."""
        warehouse = cls(spark, make_temp_path(spark, "warehouse"))
        for name in table_names:
            warehouse.named(name).adopt(input_path(data_dir, name))
        return warehouse

    def table(self, name: str, schema: StructType, **layout) -> Table:
        """Open a table in this warehouse, passing the ``layout`` options to ``Table``."""
        return Table(self.spark, f"{self.root}/{name}", schema, **layout)

    def bronze(self, feed: Feed) -> Table:
        """Open a feed's bronze table, which holds every field of every loaded record."""
        return self.table(feed.table_name, feed.minimal_schema, evolving=True)

    def records(self, feed: Feed, since: int = 0) -> DataFrame:
        """Read a feed's bronze rows, exposing its event time column as ``created_on``."""
        table = self.bronze(feed)
        return table.read(since=since).withColumn(
            "created_on", F.col(quoted(time_field(table)))
        )

    def marks(self) -> Table:
        """Open the table holding each feed's current watermark."""
        return self.table("etl_watermark", schemas.WATERMARK_SCHEMA)

    def load_log(self) -> Table:
        """Open the log of load outcomes per poll and feed."""
        return self.table("bronze_load_log", schemas.LOAD_LOG_SCHEMA)

    def facts(self) -> Table:
        """Open the table of typed transactions, partitioned by month and direction, time-sorted."""
        return self.table("fact_transactions", schemas.FACT_SCHEMA, **_FACT_LAYOUT)

    def archive(self) -> Table:
        """Open the archive of old facts moved out of the fact table, which has the same layout."""
        return self.table("fact_archive", schemas.FACT_SCHEMA, **_FACT_LAYOUT)

    def carried_totals(self) -> Table:
        """Open the table of archived fact counts and amounts per merchant id and direction."""
        return self.table("carried_totals", schemas.ARCHIVED_TOTALS_SCHEMA)

    def quarantine(self) -> Table:
        """Open the table of transactions quarantined for invalid amounts."""
        return self.table("quarantined_transactions", schemas.QUARANTINE_SCHEMA)

    def merchant_totals(self) -> Table:
        """Open the table of fact totals per merchant id, from which the summary is built."""
        return self.table("merchant_totals", schemas.MERCHANT_TOTALS_SCHEMA)

    def summary(self) -> Table:
        """Open the gold table of pay-in and pay-out totals and transaction counts per merchant."""
        return self.table("gold_merchant_pnl", schemas.SUMMARY_SCHEMA)

    def named(self, name: str) -> Table:
        """Open a built-in table, or any other table in this warehouse, by its directory name."""
        factories = self._openers()
        if name not in factories:
            raise ValueError(f"no table {name!r}; there are {', '.join(factories)}")
        return factories[name]()

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for name, open_table in self._openers().items():
            open_table().read().createOrReplaceTempView(name)

    def _openers(self) -> dict[str, Callable[[], Table]]:
        root = Folder(self.spark, self.root)
        table_names = [name for name in root.names() if root.exists(f"{name}/commits")]
        return {
            **{name: partial(self.table, name, StructType()) for name in table_names},
            **{feed.table_name: partial(self.bronze, feed) for feed in self.feeds},
            "etl_watermark": self.marks,
            "bronze_load_log": self.load_log,
            "fact_transactions": self.facts,
            "quarantined_transactions": self.quarantine,
            "merchant_totals": self.merchant_totals,
            "gold_merchant_pnl": self.summary,
        }

    @property
    def landing(self) -> str:
        """The landing path for fetched pages, read by the streaming load and the audits."""
        return input_path(self.root, "feed_pages")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, alongside the tables that record its batch ids."""
        return f"{self.root}/checkpoints/{stream_name}"

    def exclusive_run(
        self, lock_name: str = "running", lease: float | None = None
    ) -> AbstractContextManager[None]:
        """Hold the named lock for the duration of a ``with`` block to prevent concurrent runs."""
        return exclusive(
            Folder(self.spark, f"{self.root}/{lock_name}"), lease or self.lease
        )


def time_field(bronze_table: Table) -> str:
    """Return the name of a bronze table's event time column: its first timestamp column."""
    return next(
        field.name
        for field in bronze_table.schema
        if field.dataType == schemas.TIMESTAMP
    )
