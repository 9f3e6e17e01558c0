"""Base class for streaming views that incrementally maintain a result table."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.sources import storage
from starsift.sources.result_tables import UpsertTable
from starsift.streaming import runner


@dataclass
class LiveView(ABC):
    """A materialized view that a streaming query maintains in its own ``output`` directory.

    Subclasses declare the result table and define the stream of changes to it. Their parameters
    determine what is stored, so a view must be resumed with the same parameters.
    """

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    output: str

    def __post_init__(self) -> None:
        self.output = storage.absolute(self.output)

    @cached_property
    def table(self) -> UpsertTable:
        """The result table. For each key, the row from the latest batch is the current one."""
        return UpsertTable(f"{self.output}/table", self.schema, self.keys)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the result table."""
        self.table.upsert(batch_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.table.read(spark)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream; see :func:`starsift.streaming.runner.start`."""
        return runner.start(self.changes(*streams), self.store, self.output, every)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then return the result."""
        self.start(*streams).awaitTermination()
        return self.read(streams[0].sparkSession)
