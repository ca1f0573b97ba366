"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstar.sinks.keyed import KeyedTable


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on `keys`, keeping the first row seen. The keys must determine all other columns.

    Unlike in a batch query, Spark shuffles every duplicate of a key to the task that holds its state. Each Arrow
    batch is therefore deduplicated locally first, so that heavily duplicated keys do not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that write their tables and checkpoint under `target`.

    Each micro-batch is stored as a load named after its batch ID. On restart, Spark replays the last batch with the
    same ID. Table writes are idempotent per load name, so no input is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, name: str) -> None:
        """Write one micro-batch of `transform` output to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current state of the tables."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer. The caller sets a trigger and calls `start()`."""
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/_checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the `result`."""
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self.result()


class AggregateJob(StreamJob):
    """Base class for jobs whose `transform` is a stateful aggregation. Updated groups are upserted into `table`."""

    output_mode = "update"
    keys: str
    values: str

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.table = KeyedTable(spark, f"{target}/current", self.keys, self.values)

    def store(self, batch_df: DataFrame, name: str) -> None:
        if self.table.upsert(batch_df, name) is None:
            # A replayed batch must still be evaluated, or the state store would not commit its next version.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()
