"""Tables that grow by numbered batches, and a stream that follows their numbers.

A writer puts batch ``n`` into ``<root>/batch=<n>``; the success mark that Spark leaves there when
the whole write is done makes it visible.  The stream's offsets are batch numbers, so neither its
checkpoint nor the driver's memory keeps a list of the files seen so far.  The rows themselves
never pass through the stream: it hands out ranges of numbers, and each range is read as
Parquet, with columns and folders pruned as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery


def is_finished(folder: str) -> bool:
    """Whether the write to ``folder`` came to its end."""
    store, path = fs.FileSystem.from_uri(folder)
    return store.get_file_info(f"{path}/_SUCCESS").type == fs.FileType.File


def last_batch(root: str, known: int = -1) -> int:
    """The number of the newest finished batch, -1 if there is none; ``known`` is a finished one.

    Numbers have no gaps, so the search doubles its steps and then halves them.
    """

    def finished(n: int) -> bool:
        return is_finished(f"{root.rstrip('/')}/batch={n}")

    step = 1
    while finished(known + step):
        known += step
        step *= 2
    while step > 1:
        step //= 2
        if finished(known + step):
            known += step
    return known


def append_batch(rows: DataFrame, root: str, *partitions: str) -> int:
    """Write ``rows`` as the next batch and return its number.  One writer at a time.

    A batch that a stopped writer left unfinished is replaced.
    """
    n = last_batch(root) + 1
    writer = rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partitions).parquet(f"{root.rstrip('/')}/batch={n}")
    return n


def read_batches(spark: SparkSession, root: str, schema: str, first: int, last: int) -> DataFrame:
    """The rows of batches ``first`` to ``last``, with their ``batch`` number."""
    root = root.rstrip("/")
    folders = [f"{root}/batch={n}" for n in range(first, last + 1)]
    return spark.read.schema(f"{schema}, batch BIGINT").option("basePath", root).parquet(*folders)


@dataclass
class NumberRange(InputPartition):
    first: int
    last: int


class BatchNumberReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.root = options["path"]
        self.known = -1

    def initialOffset(self) -> dict:
        return {"last": -1}

    def latestOffset(self) -> dict:
        self.known = last_batch(self.root, self.known)
        return {"last": self.known}

    def partitions(self, start: dict, end: dict) -> list[NumberRange]:
        return [NumberRange(start["last"] + 1, end["last"])] if end["last"] > start["last"] else []

    def read(self, partition: NumberRange) -> Iterator[tuple[int, int]]:
        yield partition.first, partition.last


class BatchNumbers(DataSource):
    """``spark.readStream.format("batch_numbers")``: ranges of new batch numbers, one row each."""

    @classmethod
    def name(cls) -> str:
        return "batch_numbers"

    def schema(self) -> str:
        return "first BIGINT, last BIGINT"

    def streamReader(self, schema) -> BatchNumberReader:
        return BatchNumberReader(self.options)


def follow(
    spark: SparkSession,
    root: str,
    schema: str,
    load: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    batches_per_load: int | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``load(rows, number)`` for the new batches below ``root``.

    ``number`` is that of the first batch in ``rows``.  After a failure the same batches come again
    under the same number, so ``load`` should replace what it wrote for it.  ``batches_per_load``
    bounds how many are loaded at once after a backlog.
    """
    spark.dataSource.register(BatchNumbers)

    def run(numbers: DataFrame, _: int) -> None:
        first, last = numbers.agg(F.min("first"), F.max("last")).first()
        if first is None:
            return
        step = batches_per_load or last - first + 1
        for n in range(first, last + 1, step):
            load(read_batches(numbers.sparkSession, root, schema, n, min(last, n + step - 1)).drop("batch"), n)

    return (
        spark.readStream.format("batch_numbers")
        .load(root)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
