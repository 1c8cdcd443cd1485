"""Deliver a table to a folder outside Spark's reach, all of it or nothing.

``df.write.format("delivery")`` writes the rows on the executors, each task to files of its
own. They can't be seen until the delivery's manifest, one small file that lists them, is
moved into place at the end. If a task fails for good, what the others wrote is removed and
an earlier delivery of the same name stays. Of repeated deliveries the last one counts.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

FORMAT = "delivery"


def _open(target: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(target)
    return system, path.rstrip("/")


@dataclass
class DeliveredFile(WriterCommitMessage):
    """What a finished task reports; ``name`` is empty if it had no rows."""

    name: str
    rows: int


class DeliveryWriter(DataSourceArrowWriter):
    """Writes part files on the executors and publishes them on the driver."""

    def __init__(self, target: str, delivery: str) -> None:
        self.target, self.delivery, self.attempt = target, delivery, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> DeliveredFile:
        # a name of its own: a task that runs twice leaves two files, and only one is reported
        name, rows, writer = f"parts/{self.delivery}-{self.attempt}-{uuid.uuid4().hex}.parquet", 0, None
        system, path = _open(self.target)
        try:
            for batch in iterator:
                if writer is None:
                    system.create_dir(f"{path}/parts", recursive=True)
                    writer = pq.ParquetWriter(f"{path}/{name}", batch.schema, filesystem=system)
                writer.write_batch(batch)
                rows += batch.num_rows
        finally:
            if writer is not None:
                writer.close()
        return DeliveredFile(name if writer else "", rows)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files = {m.name: m.rows for m in messages if isinstance(m, DeliveredFile) and m.name}
        system, path = _open(self.target)
        system.create_dir(f"{path}/manifests", recursive=True)
        draft = f"{path}/manifests/.{self.attempt}"
        with system.open_output_stream(draft) as out:
            out.write(json.dumps({"delivery": self.delivery, "files": files}).encode())
        system.move(draft, f"{path}/manifests/{self.delivery}@{time.time_ns():020}.json")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, path = _open(self.target)
        for m in messages:
            if isinstance(m, DeliveredFile) and m.name:
                system.delete_file(f"{path}/{m.name}")


class Delivery(DataSource):
    """Options: ``path``, the target folder, and ``delivery``, the name of this delivery."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> DeliveryWriter:
        return DeliveryWriter(self.options["path"], self.options["delivery"])


def deliver(df: DataFrame, target: str, delivery: str) -> None:
    """Deliver all rows of ``df`` to the folder ``target`` under a name, or fail and change nothing."""
    df.sparkSession.dataSource.register(Delivery)
    df.write.format(FORMAT).option("path", target).option("delivery", delivery).mode("append").save()


def read_delivery(spark: SparkSession, target: str, delivery: str, schema: StructType) -> DataFrame:
    """The rows of a delivery as its receiver sees them: none before it is complete."""
    system, path = _open(target)
    listed = system.get_file_info(fs.FileSelector(f"{path}/manifests", allow_not_found=True))
    manifests = [f.path for f in listed if f.base_name.rpartition("@")[0] == delivery]
    if not manifests:
        return spark.createDataFrame([], schema)
    with system.open_input_stream(max(manifests)) as file:
        names = json.loads(file.read())["files"]
    base = target.rstrip("/")
    return spark.read.schema(schema).parquet(*[f"{base}/{n}" for n in names]) if names else spark.createDataFrame([], schema)
