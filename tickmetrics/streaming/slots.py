"""Results by time slot that stay right while rows arrive late and in any order.

Some results of a slot depend on all rows near it, so a late row changes what
was already stored. Each micro-batch therefore:

1. adds its rows to a store partitioned by slot and batch; a row goes to every
   slot whose result it can change (a retried batch overwrites its own folders,
   so a retry never doubles rows);
2. computes the result of exactly the slots that the batch touched, from all
   their stored rows (other folders aren't listed or read);
3. replaces those slots' partitions of the output table.

Every step gives the same table when it is repeated, so a stopped or failed
stream resumes from its checkpoint without loss or repeats.

Slots are short, so a long history has very many. Neighbours are therefore
stored and replaced together, as one folder of ``SLOTS_TOGETHER``: the number of
files grows far slower than the history, and "slot" below means such a group.

A slot that was touched by many batches has many small files. Once they are
over a limit, its rows are written once more as one piece, which later batches
read instead. The pieces that it replaces are removed when the next batch
shows that this one is committed, if this run wrote them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmetrics.functions.timeparse import floor_div

DEFAULT_TRIGGER = "30 seconds"
#: Batches whose files a slot may consist of before they are merged.
MOST_PIECES = 8
#: Neighbouring slots that share a folder.
SLOTS_TOGETHER = 30


def _replace_partitions(rows: DataFrame, path: str, *keys: str) -> None:
    """Overwrite only the partitions that ``rows`` has; few files each, split where a slot is large."""
    (rows.hint("rebalance", *keys[:1]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


class SlotRefresher:
    """The per-batch work (see module doc).

    ``place`` turns a batch into rows with a long ``slot``, repeated for every
    slot that needs them. ``compute`` turns all rows of some slots into their
    results, with ``slot``. Adding rows may change a slot's result, but must not
    empty it.
    """

    def __init__(
        self,
        store: str,
        output: str,
        place: Callable[[DataFrame], DataFrame],
        compute: Callable[[DataFrame], DataFrame],
        most_pieces: int = MOST_PIECES,
    ):
        self.store, self.output, self.place, self.compute = store, output, place, compute
        self.most_pieces = most_pieces
        self.written: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.replaced: list[tuple[int, str]] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._remove_replaced(spark, batch_id)
        rows = self._grouped(self.place(batch).withColumn("single", F.col("slot")))
        rows = rows.withColumns({"batch": F.lit(batch_id), "merged": F.lit(0)})
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = sorted(r["slot"] for r in rows.select("slot").distinct().collect())
            if not touched:
                return
            _replace_partitions(rows, self.store, "slot", "batch", "merged")
        finally:
            rows.unpersist()
        for slot in touched:
            self.written[slot].append((batch_id, 0))
        stored = self._stored(spark, touched, batch_id)
        singles = stored.drop("batch", "merged", "slot").withColumnRenamed("single", "slot")
        _replace_partitions(self._grouped(self.compute(singles)), self.output, "slot")
        self._merge(stored, batch_id)

    @staticmethod
    def _grouped(rows: DataFrame) -> DataFrame:
        """``rows`` with the number of the slot's group as ``slot``."""
        return rows.withColumn("slot", floor_div(F.col("slot"), SLOTS_TOGETHER))

    def _stored(self, spark: SparkSession, slots: list[int], batch_id: int) -> DataFrame:
        """All rows of ``slots`` up to this batch, from the last merged piece of each on."""
        folders = [f"{self.store}/slot={n}" for n in slots]
        read = spark.read.option("basePath", self.store).parquet(*folders)
        # A merged piece of this very batch comes from an attempt that failed.
        read = read.where((F.col("merged") == 0) | (F.col("batch") < batch_id))
        merged = read.where("merged = 1").groupBy("slot").agg(F.max("batch").alias("_from"))
        current = F.col("_from").isNull() | (F.col("batch") > F.col("_from")) | (
            (F.col("batch") == F.col("_from")) & (F.col("merged") == 1)
        )
        return read.join(merged, "slot", "left").where(current).drop("_from")

    def _merge(self, stored: DataFrame, batch_id: int) -> None:
        pieces = stored.groupBy("slot").agg(F.count_distinct("batch").alias("n"))
        slots = [r["slot"] for r in pieces.where(F.col("n") > self.most_pieces).collect()]
        if not slots:
            return
        whole = stored.where(F.col("slot").isin(slots)).withColumns({"batch": F.lit(batch_id), "merged": F.lit(1)})
        _replace_partitions(whole, self.store, "slot", "batch", "merged")
        for slot in slots:
            # When a batch is run again, its merged piece is written anew, too, and stays.
            old = set(self.written[slot]) - {(batch_id, 1)}
            self.replaced += [(batch_id, f"{self.store}/slot={slot}/batch={b}/merged={m}") for b, m in old]
            self.written[slot] = [(batch_id, 1)]

    def _remove_replaced(self, spark: SparkSession, batch_id: int) -> None:
        """Remove pieces that this run wrote and that an earlier, by now committed, batch replaced."""
        done = [path for since, path in self.replaced if since < batch_id]
        self.replaced = [r for r in self.replaced if r[0] >= batch_id]
        for path in done:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def start_refresh(
    rows: DataFrame,
    refresher: SlotRefresher,
    checkpoint: str,
    *,
    processing_time: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the stream that keeps a refresher's output current."""
    writer = rows.writeStream.foreachBatch(refresher).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
