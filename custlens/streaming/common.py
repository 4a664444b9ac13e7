"""Stream sources, triggers, the per-batch upsert sink, where state is kept, and the watch over rows that come too late."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from custlens.session import RECOMMENDED_CONF, mark, path_exists

# State grows with the stream, so it is kept on the executors' disks, whatever the session's own store is.
_STORE = "spark.sql.streaming.stateStore.providerClass"
# Unless the session sets them: all stores of an executor share one memory limit, and
# writes do without the extra lookup that only serves to report the number of keys, and
# no batch without rows follows just to clear old state: the next one with rows does that.
_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_parquet_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``source_dir`` (oldest first).

    A micro-batch takes all files that have arrived unless ``max_files_per_trigger`` limits it.
    """
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def batch_sink(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer: each micro-batch becomes version ``batch_id`` of an upsert table.

    Overwriting exactly that version makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_version={batch_id}")
    return write


class LateRows(StreamingQueryListener):
    """Counts the rows that any batch of a stream drops as too late, and leaves a mark at the first."""

    def __init__(self, spark: SparkSession, mark_path: str):
        self._spark, self._mark_path = spark, mark_path
        self.dropped = Counter()  # by run
        self._ended: set[str] = set()
        self._change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        late = sum(s.numRowsDroppedByWatermark for s in event.progress.stateOperators)
        run = str(event.progress.runId)
        if late and not self.dropped[run]:
            mark(self._spark, self._mark_path)
        self.dropped[run] += late

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def total(self, run: str, seconds: float = 60) -> int:
        """Rows dropped in the run, once all its events are in."""
        with self._change:
            if not self._change.wait_for(lambda: run in self._ended, seconds):
                raise RuntimeError("the stream's last progress reports did not arrive")
        return self.dropped[run]


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; the session's settings are put back afterwards."""
    new = {k: v for k, v in _STORE_DEFAULTS.items() if spark.conf.get(k, None) is None}
    before = spark.conf.get(_STORE)
    for k, v in {**new, _STORE: RECOMMENDED_CONF[_STORE]}.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        spark.conf.set(_STORE, before)
        for k in new:
            spark.conf.unset(k)


def run_until_caught_up(writer, checkpoint: str, query_name: str | None = None) -> None:
    """Start a stream that processes everything available now, in micro-batches, and stops.

    Progress (offsets, state) is saved under ``checkpoint`` after each batch.
    For a continuously running job use ``trigger(processingTime=...)`` instead.

    A row that came too late for the watermark, in any batch, raises an error
    instead of being lost.  By then its batch is committed, so a mark beside the
    checkpoint makes every later run fail too, until the table is built anew with a
    new checkpoint.
    """
    spark = SparkSession.active()
    incomplete = f"{checkpoint.rstrip('/')}-incomplete"
    if path_exists(spark, incomplete):
        raise RuntimeError("rows were lost because they came too late; build the table anew with a new checkpoint and more lateness")
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    watch = LateRows(spark, incomplete)
    spark.streams.addListener(watch)
    try:
        with state_on_disk(spark):
            q = w.start()
        q.awaitTermination()
        late = watch.total(str(q.runId))
    finally:
        spark.streams.removeListener(watch)
    if late:
        raise RuntimeError(f"{late} rows came later than the lateness allowed; run again from the start with more")
