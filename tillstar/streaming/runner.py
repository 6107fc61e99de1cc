"""Write a stream to a store with exactly-once semantics.

Each micro-batch commits all its table changes and its batch ID in a single new store version.
A batch that Spark replays after a restart is detected by its ID and skipped.

Lines may arrive months late and must not be dropped, so the jobs have no watermark. Unbounded state,
such as the invoices already counted, is kept in the store's Parquet tables rather than in executor
state. Each batch runs plain DataFrame code that pre-aggregates hot keys before the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.errors import MissingInputError
from tillstar.session import shuffling_into
from tillstar.sources.files import Files, join
from tillstar.sources.formats import PARQUET
from tillstar.sources.store import DraftVersion, Store, Version


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally maintains a stored result.

    Attributes:
        prepare: transforms the source stream into the rows of each micro-batch.
        apply: merges one micro-batch into the stored tables.
        result: reads the result from the stored tables.
        state_partitions: state store partition count. Set it if ``prepare`` aggregates; batches then hold the updated
            groups. By default Spark would keep a state store per shuffle partition, however small the state.
    """

    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[DraftVersion, DataFrame], None]
    result: Callable[[Version], DataFrame]
    state_partitions: int | None = None

    def start(
        self, source: DataFrame, store: Store, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``5 minutes``), or with ``availableNow`` if omitted."""
        checkpoint_path = join(store.path, "_stream")
        if "batch_id" in store.current().notes and not Files(
            store.spark, checkpoint_path
        ).exists(checkpoint_path):
            raise MissingInputError(
                f"The stream's progress at {checkpoint_path} is gone; start again with an empty store."
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= store.current().notes.get("batch_id", -1):
                # Spark commits a batch's streaming state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
                return
            with store.update() as draft:
                self.apply(draft, batch)
                draft.notes["batch_id"] = batch_id

        writer = self.prepare(source).writeStream.foreachBatch(commit_batch)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        writer = writer.option("checkpointLocation", checkpoint_path)
        if not self.state_partitions:
            return writer.start()
        with shuffling_into(source.sparkSession, self.state_partitions):
            return writer.outputMode("update").start()

    def catch_up(self, source: DataFrame, store: Store) -> DataFrame:
        """Process all new data since the last run and return the result."""
        query = self.start(source, store)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not store.current().tables:
            with store.update() as draft:
                self.apply(
                    draft,
                    self.prepare(PARQUET.read(store.spark, [], dict(source.dtypes))),
                )
        return self.result(store.current())
