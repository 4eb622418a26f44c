"""Readers for feed, lake and warehouse data, from either a Parquet snapshot or live storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from signalmill import schemas
from signalmill.folders import Folder
from signalmill.frames import create_empty_df
from signalmill.sources.lake import FolderLake
from signalmill.sources.warehouse import Warehouse

# If set, tables containing JSON are repartitioned into this many partitions before parsing. This only helps
# when there are fewer row groups than cores, since JSON is far more expensive to parse than to scan.
PARSING_TASKS = "spark.signalmill.parsingTasks"


class Dataset:
    """Reads the tables ``<folder>/<name>.parquet`` with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder)

    @staticmethod
    def of(spark: SparkSession, source: "str | Dataset") -> "Dataset":
        """Open the dataset at the path ``source``, or return ``source`` if it is already a dataset."""
        return source if isinstance(source, Dataset) else Dataset(spark, source)

    def has(self, name: str) -> bool:
        """Return whether the dataset contains the given table."""
        return self._folder.has(f"{name}.parquet")

    def copy_to(self, warehouse: Warehouse, name: str) -> None:
        """Initialize a warehouse table as a copy of this dataset's table."""
        warehouse.adopt(name, self._folder.child(f"{name}.parquet"))

    def feed_pages(self) -> DataFrame:
        """Read the captured event feed responses, one row per page. Pages may be duplicated."""
        return self._read_json_table("feed_pages", schemas.FEED_PAGES)

    def ingest_checkpoints(self) -> DataFrame:
        """Read each org's event id high-water mark from before the captured polls."""
        return self._read("ingest_checkpoints", schemas.INGEST_CHECKPOINTS)

    def lake_files(self) -> DataFrame:
        """Read every file in the lake, including its full content."""
        return self._read_json_table("lake_files", schemas.LAKE_FILES, "path")

    def file_ledger(self) -> DataFrame:
        """Read the lake paths that the loader has processed, which may contain duplicates.

        Return an empty DataFrame if the ledger does not exist.
        """
        if not self.has("file_ledger"):
            return create_empty_df(self.spark, schemas.FILE_LEDGER)
        return self._read("file_ledger", schemas.FILE_LEDGER)

    def raw_events(self, for_parsing: bool = True) -> DataFrame:
        """Read the raw table, one row per event id.

        Pass ``for_parsing=False`` to skip repartitioning if the payloads will not be parsed.
        """
        if not for_parsing:
            return self._read("raw_events", schemas.RAW_EVENTS)
        return self._read_json_table("raw_events", schemas.RAW_EVENTS, "event_id")

    def suppressed_users(self) -> DataFrame:
        """Read the manually maintained list of users to exclude from audiences."""
        return self._read("suppressed_users", schemas.SUPPRESSED_USERS)

    def campaign_sends(self) -> DataFrame:
        """Read each campaign's treatment and holdout assignments."""
        return self._read("campaign_sends", schemas.CAMPAIGN_SENDS)

    def followup_events(self) -> DataFrame:
        """Read the raw events from after the campaigns started."""
        return self._read_json_table("followup_events", schemas.RAW_EVENTS, "event_id")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            self._folder.child(f"{name}.parquet")
        )

    def _read_json_table(
        self, name: str, schema: StructType, *partition_cols: str
    ) -> DataFrame:
        df = self._read(name, schema)
        num_partitions = self.spark.conf.get(PARSING_TASKS, None)
        return (
            df.repartition(int(num_partitions), *partition_cols)
            if num_partitions
            else df
        )


class LiveDataset(Dataset):
    """Provides read-only access to the live warehouse and lake for diagnostics.

    Tables that no job maintains, such as the feed pages, are read from ``folder``.
    """

    _STORED_AS = {
        "ingest_checkpoints": "ingest_checkpoints",
        "file_ledger": "file_ledger",
        "raw_events": "raw_events",
        "followup_events": "raw_events",
        "suppressed_users": "seed_suppressed_users",
    }

    def __init__(
        self,
        warehouse: Warehouse,
        lake: FolderLake | None = None,
        folder: str | None = None,
    ) -> None:
        super().__init__(warehouse.spark, folder or warehouse.root)
        self._warehouse, self._lake = warehouse, lake

    def has(self, name: str) -> bool:
        return name in self._STORED_AS or super().has(name)

    def copy_to(self, warehouse: Warehouse, name: str) -> None:
        warehouse.table(name).replace(self._warehouse.read(name))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if name in self._STORED_AS:
            return self._warehouse.read(self._STORED_AS[name])
        if name == "lake_files" and self._lake:
            return (
                self._lake.read()
                .withColumn("modified_at", lit(None).cast("timestamp"))
                .select(*schema.names)
            )
        return super()._read(name, schema)
