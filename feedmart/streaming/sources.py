"""Streaming sources and the run loop shared by the streaming jobs.

A feed stream reads the files that land in an arrival folder with the
feed's declared all-text schema.  Files are taken oldest first, a bounded
number per micro-batch; rows of one arrival (one ``received_at``) must sit
in one file, and files must land in arrival order.  The streaming operators
do not rely on micro-batch boundaries: each orders its rows by
``received_at`` and treats equal values as one step, so any number of
arrivals may share a batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmart.sources.feeds import Feed
from feedmart.sources.store import checkpoint_root, lake_root

DEFAULT_FILES_PER_BATCH = 100


def feed_stream(spark: SparkSession, arrivals_dir: str, feed: Feed,
                files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """A stream of the feed's rows from the files landing in ``arrivals_dir``."""
    return (
        spark.readStream.schema(feed.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(arrivals_dir)
    )


def stream_paths(spark: SparkSession, name: str, root: str | None = None) -> tuple[str, str]:
    """Output folder and checkpoint folder of a named stream, both in shared storage.

    ``root`` separates independent runs of the same stream (for instance over
    different arrival folders); a restart must reuse the root of its run.
    """
    if root:
        return f"{root}/out/{name}", f"{root}/checkpoints/{name}"
    return f"{lake_root(spark)}/stream/{name}", f"{checkpoint_root(spark)}/feedmart-streams/{name}"


def _start(spark: SparkSession, writer: DataStreamWriter, state_partitions: int) -> StreamingQuery:
    """Start a query with its state split into ``state_partitions`` partitions.

    A stateful query fixes its number of state partitions from the shuffle
    setting when it first starts (later restarts reuse the checkpointed
    value).  The query keeps its own copy of the session settings, so the
    caller's settings are restored as soon as the query has started.
    """
    # Without new rows there is nothing to do: state that expires by the clock can wait for the next batch.
    own = {"spark.sql.shuffle.partitions": str(state_partitions), "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    before = {key: spark.conf.get(key) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run_to_end(spark: SparkSession, make_writer: Callable[[], DataStreamWriter], restarts: int = 0,
               state_partitions: int | None = None) -> None:
    """Run a stream until every available file is consumed.

    With ``restarts`` the stream is stopped after its first batch that many
    times and started again from its checkpoint before it drains, which is
    how a job resumes after a stop.  State is partitioned over the cluster's
    cores unless ``state_partitions`` says otherwise.
    """
    parts = state_partitions or spark.sparkContext.defaultParallelism
    for _ in range(restarts):
        query = _start(spark, make_writer().trigger(processingTime="0 seconds"), parts)
        _stop_after_a_batch(query)
    query = _start(spark, make_writer().trigger(availableNow=True), parts)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _stop_after_a_batch(query: StreamingQuery, timeout_s: float = 300.0) -> None:
    """Stop a running query once it has processed a batch, or once it finds nothing new to read."""
    started = time.monotonic()
    while time.monotonic() - started < timeout_s and query.isActive:
        if any(p.get("numInputRows", 0) > 0 for p in query.recentProgress):
            break
        status = query.status
        if status.get("message") == "Waiting for data to arrive" and not status.get("isTriggerActive"):
            break
        time.sleep(0.2)
    query.stop()
