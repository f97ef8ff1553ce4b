"""Apply each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termlake.session import rebind_to_session, new_session_with_settings
from termlake.sources.store import Draft, Store
from termlake.workspace import (
    MaterializedResult,
    save,
    scratch_scope,
    allocate_temporary_folder,
)


def make_first_batch_predicate(metadata_key: str) -> Callable[[Draft], bool]:
    """Build a predicate for one job run that is true until a draft it has checked is committed."""
    run_id = uuid4().hex

    def is_first_batch(draft: Draft) -> bool:
        stored_run_id, draft.notes[metadata_key] = draft.notes.get(metadata_key), run_id
        return stored_run_id != run_id

    return is_first_batch


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to a store.

    The batch id is committed atomically with the batch's changes. If the job fails before the commit,
    no changes are visible and Spark replays the batch. If it fails just after, the replayed batch
    is detected and skipped. The checkpoint is kept inside the store so that the two stay in sync.

    Attributes:
        output_mode: 'append' for a stream of rows, 'update' for the changed rows of an aggregation.
        settings: Spark configuration that the stream requires. If set, the stream runs in a separate session.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Draft, MaterializedResult], None]
    output_mode: str = "append"
    settings: Mapping[str, str] | None = None

    def start(
        self, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running at the given ``trigger_interval`` (e.g. '1 minute')."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        stream_df = self.rows
        if self.settings:
            # Timers keep triggering no-data micro-batches, so disable those for a job that must terminate.
            no_data_settings = {
                "spark.sql.streaming.noDataMicroBatches.enabled": bool(trigger_interval)
            }
            stream_df = rebind_to_session(
                new_session_with_settings(
                    store.spark, {**self.settings, **no_data_settings}
                ),
                stream_df,
            )
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", store.folder / f"checkpoints/{self.name}")
            .foreachBatch(
                lambda batch_df, batch_id: self._commit(store, batch_df, batch_id)
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, store: Store) -> None:
        self.start(store).awaitTermination()

    @scratch_scope()
    def _commit(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch exactly once, even if it is skipped, because evaluating it advances
        # the streaming state. Read it back in the store's session, which has adaptive query execution.
        folder = allocate_temporary_folder(store.spark)
        try:
            materialized = save(batch_df, folder.path)
            draft = store.draft()
            batch_id_key = f"{self.name}.batch"
            if batch_id > draft.notes.get(batch_id_key, -1):
                self.apply(
                    draft,
                    replace(
                        materialized,
                        rows=store.spark.read.schema(batch_df.schema).parquet(
                            folder.path
                        ),
                    ),
                )
                draft.notes[batch_id_key] = batch_id
                draft.publish()
        finally:
            folder.remove()
