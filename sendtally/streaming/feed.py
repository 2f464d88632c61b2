"""A streaming Parquet file source with helpers for exactly-once processing."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sendtally.plans.warehouse import Warehouse
from sendtally.session import cached, create_empty_df, settings
from sendtally.sources.files import Folder
from sendtally.sources.inputs import Inputs
from sendtally.sources.tables import IdempotencyKey, TableSpec

BatchWriter = Callable[[DataFrame, Warehouse, IdempotencyKey], object]


@dataclass(frozen=True)
class StreamFeed:
    """A streaming job's landing folder and checkpoint location; both must be on shared storage.

    Without a trigger ``interval`` such as "1 minute", a job processes the available files and stops.

    There is no watermark, so late rows are never dropped and every id is kept in state.

    ``state_partitions`` defaults to the session's shuffle partition count. Each state partition
    adds overhead to every batch, and the count is fixed when a job first starts.
    """

    folder: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the landing folder as a stream with the given schema."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.schema(schema).options(**options).parquet(self.folder)

    @staticmethod
    def once(rows: DataFrame, id_column: str) -> DataFrame:
        """Deduplicate rows by ``id_column``, within and across batches."""
        # Streaming deduplication has no map-side step. Deduplicating per input partition first
        # avoids shuffling every duplicate of a row to a single task.
        salted_df = rows.withColumn("_salt", spark_partition_id())
        return (
            salted_df.dropDuplicates([id_column, "_salt"])
            .drop("_salt")
            .dropDuplicates([id_column])
        )

    def append(
        self, query_name: str, rows: DataFrame, output_path: str
    ) -> StreamingQuery:
        """Append each row exactly once to a Parquet file sink."""
        writer = rows.writeStream.format("parquet").option("path", output_path)
        return self._start(query_name, rows.sparkSession, writer)

    def upsert(
        self,
        totals: DataFrame,
        warehouse: Warehouse,
        spec: TableSpec,
        keys: Sequence[str],
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a table. Replaying a batch writes the same totals."""

        def write_batch(batch_df: DataFrame, _: int) -> None:
            warehouse.reopened()[spec].upsert(batch_df, keys)

        return self._start_batches(spec.name, totals, write_batch)

    def maintain(
        self,
        query_name: str,
        stream_df: DataFrame,
        warehouse: Warehouse,
        write_fn: BatchWriter,
    ) -> StreamingQuery:
        """Call ``write_fn`` with each non-empty batch, the latest tables and an idempotency key.

        After a crash, Spark replays the last batch, and tables that already committed its key skip it.
        The batch is still fully evaluated, because that is what commits the streaming state.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = Folder(warehouse.spark, f"{self.checkpoint}/{query_name}").read(
                "metadata"
            )["id"]
            with cached(batch_df):
                if batch_df.count():
                    write_fn(
                        batch_df,
                        warehouse.reopened(),
                        IdempotencyKey(f"{query_name}/{query_id}", str(batch_id)),
                    )

        return self._start_batches(query_name, stream_df, write_batch)

    def _start_batches(
        self,
        query_name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        spark = stream_df.sparkSession

        def write_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Adaptive query execution (AQE) is disabled in a stream's own session. A union runs in
            # the session of its left side, which restores skew handling and well-sized output files.
            write_batch(
                create_empty_df(spark, batch_df.schema.toNullable()).unionByName(
                    batch_df
                ),
                batch_id,
            )

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            write_batch_with_aqe
        )
        return self._start(query_name, spark, writer)

    def _start(
        self, query_name: str, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start a query, resuming from the checkpoint for ``query_name`` if there is one."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_conf = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        with settings(spark, shuffle_conf if self.state_partitions else {}):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoint}/{query_name}"
            )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait until all queries have stopped. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def create_replay_feed(
    inputs: Inputs, table_name: str, work_folder: str, num_batches: int = 3
) -> StreamFeed:
    """Create a feed that replays a stored table in order over several batches, to test a stream."""
    files_per_batch = inputs.spark.sparkContext.defaultParallelism
    landing_path = f"{work_folder}/landing"
    row_position = struct("_metadata.file_name", "_metadata.row_index")
    indexed_df = inputs[table_name].withColumn("_place", row_position)
    indexed_df.repartitionByRange(num_batches * files_per_batch, "_place").drop(
        "_place"
    ).write.parquet(landing_path)
    return StreamFeed(
        landing_path,
        f"{work_folder}/progress",
        files_per_batch,
        state_partitions=files_per_batch,
    )
