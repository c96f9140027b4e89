"""Exactly-once processing of streaming micro-batches into a table store.

Rows may arrive weeks late and must not be dropped, so a watermark can't bound Spark's state store.
Jobs keep their state in stored tables instead, where old periods add no work until accessed. Each batch
only appends increments for the affected keys, and small folders are compacted periodically.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerlake.sources.store import Change, TableStore


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings for a stream.

    Without a ``poll_interval``, a job processes all available data and returns its table. With one,
    such as '1 minute', it polls for new files until its query is stopped.
    """

    files_per_batch: int = 10_000
    poll_interval: str | None = None


CATCH_UP = Pace()


def _check_resumable(store: TableStore, job: str, parameters: dict[str, str]) -> None:
    """Raise if the checkpoint is missing or stale, or if the stored state was built with different parameters."""
    committed_batch_id = store.progress(job)
    if committed_batch_id is None:
        return
    if committed_batch_id >= 0 and not store.folder.is_file(
        f"checkpoints/{job}/offsets/{committed_batch_id}"
    ):
        raise RuntimeError(
            f"the checkpoint of {job} is missing or older than its tables in {store.folder.path}"
        )
    if (stored_parameters := store.progress(f"{job}.parameters")) != parameters:
        raise ValueError(
            f"{job} in {store.folder.path} was built with {stored_parameters}; use a new location to change them"
        )


def run_stream(
    store: TableStore,
    job: str,
    stream_df: DataFrame,
    process_batch: Callable[[Change, DataFrame], None],
    pace: Pace,
    **state_parameters,
) -> None:
    """Call ``process_batch`` for each micro-batch and commit its writes atomically with the batch id.

    Spark replays a batch if the query stopped before checkpointing its completion. The stored id shows
    whether that batch was committed, so it is applied exactly once and never partially. ``state_parameters``
    holds the parameters that the stored state depends on, which must not change between runs.
    """
    parameters = {name: str(value) for name, value in state_parameters.items()}
    _check_resumable(store, job, parameters)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id != store.progress(job):
            with store.change() as change:
                process_batch(change, batch_df)
                change.record(job, batch_id)
                change.record(f"{job}.parameters", parameters)
        store.fold_small_folders()

    trigger = (
        {"processingTime": pace.poll_interval}
        if pace.poll_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", f"{store.folder.path}/checkpoints/{job}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.progress(job) is None:
        # No files have arrived yet, so run an empty batch to create the job's tables.
        commit_batch(store.read_folders([], stream_df.schema), -1)
