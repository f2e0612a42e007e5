"""Table writers: versioned Parquet tables with an atomic commit, and CSV exports.

A table lives in one folder.  Each write lands in folders of its own and
becomes visible only when a small commit file is created under ``_commits``.
The commit lists every folder that makes up the table, so a write can add to
what is stored, or replace some partitions, without touching the rest; readers
take the highest-numbered commit.  A job stopped
mid-write therefore leaves the previous version in place, and rerunning it
simply commits a new version.  Commit files are created, never overwritten,
through the Hadoop file-system API, so the same code runs on HDFS, object
stores and local disks.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class _FileSystem:
    """Thin access to the Hadoop FileSystem of a path through the JVM gateway."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def write_new(self, p: str, text: str) -> None:
        """Create file ``p`` holding ``text``; fail if it exists."""
        tmp = self.path(p + f".tmp-{uuid.uuid4().hex}")
        out = self.fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if self.exists(p) or not self.fs.rename(tmp, self.path(p)):
            self.fs.delete(tmp, False)
            raise FileExistsError(p)

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def current(self, name: str) -> dict | None:
        """Metadata of the committed version of ``name``, or None if never written."""
        names = sorted(n for n in self._fs.list_names(self._commits(name)) if n.endswith(".json"))
        if not names:
            return None
        return json.loads(self._fs.read_text(f"{self._commits(name)}/{names[-1]}"))

    def history(self, name: str) -> list[dict]:
        """Metadata of every committed version of ``name``, oldest first."""
        names = sorted(n for n in self._fs.list_names(self._commits(name)) if n.endswith(".json"))
        return [json.loads(self._fs.read_text(f"{self._commits(name)}/{n}")) for n in names]

    def read_record(self, record: dict) -> DataFrame:
        """The version of a table described by a commit record."""
        from pyspark.sql.types import StructType
        schema = StructType.fromJson(json.loads(record["schema"]))
        if not record["folders"]:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", record["location"])
                .parquet(*[f"{record['location']}/{f}" for f in record["folders"]]).select(*schema.fieldNames()))

    def read_added(self, record: dict) -> DataFrame:
        """Only the rows that a commit wrote itself."""
        return self.read_record({**record, "folders": record["added"]})

    def folders(self, name: str) -> list[str]:
        """Names of the partition folders directly under ``name``."""
        return [n for n in self._fs.list_names(f"{self.root}/{name}") if "=" in n]

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = (),
              meta: dict | None = None, keep: list[str] | None = None) -> dict:
        """Write ``df`` as a new version of ``name`` and commit it.

        ``keep`` lists folders of the current version that stay in the table as
        they are; without it, ``df`` replaces the whole table.
        """
        seq = (self.current(name) or {"seq": 0})["seq"] + 1
        version, written = self._write_folders(df, name, partition_by)
        return self._commit(df, name, partition_by, seq, version, written, keep or [], meta)

    def append(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> dict:
        """Add rows to a table; what it holds is not written again.

        When another job commits first, the new folders are added to its version.
        """
        version, written = self._write_folders(df, name, partition_by)
        while True:
            stored = self.current(name) or {"seq": 0, "folders": []}
            try:
                return self._commit(df, name, partition_by, stored["seq"] + 1, version, written, stored["folders"])
            except FileExistsError:
                continue

    def _write_folders(self, df: DataFrame, name: str, partition_by: tuple[str, ...]) -> tuple[str, list[str]]:
        version = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        location, written = f"{self.root}/{name}/versions", [f"write={version}"]
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{location}/{written[0]}")
        for _ in partition_by:
            written = [f"{f}/{n}" for f in written for n in self._fs.list_names(f"{location}/{f}") if "=" in n]
        return version, written

    def _commit(self, df: DataFrame, name: str, partition_by: tuple[str, ...], seq: int, version: str, written: list[str],
                keep: list[str], meta: dict | None = None) -> dict:
        record = {"seq": seq, "version": version, "location": f"{self.root}/{name}/versions", "folders": [*keep, *written],
                  "added": written, "partition_by": list(partition_by), "schema": df.schema.json()}
        record.update(meta or {})
        self._fs.write_new(f"{self._commits(name)}/{seq:010d}.json", json.dumps(record))
        return record

    def reserve_numbers(self, name: str, count: int, above: int = 0) -> int:
        """Set ``count`` numbers aside for new rows of a table; returns the number before the first.

        Reservations are files that only one job can create, so jobs that run at once
        get different numbers.  Those of a job that stops are never given again.
        """
        folder = f"{self.root}/{name}/_numbers"
        while True:
            taken = sorted(n for n in self._fs.list_names(folder) if n.endswith(".json"))
            before = max(above, json.loads(self._fs.read_text(f"{folder}/{taken[-1]}"))["last"] if taken else 0)
            try:
                self._fs.write_new(f"{folder}/{len(taken) + 1:010d}.json", json.dumps({"last": before + count}))
                return before
            except FileExistsError:
                continue

    def read(self, name: str) -> DataFrame:
        """The committed version of ``name``; its declared schema is reapplied."""
        record = self.current(name)
        if record is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.read_record(record)


# Text stays as it is: blanks at the edges are kept, quotes are doubled inside
# quotes, and empty text ("") differs from NULL (nothing).
CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quote": '"', "escape": '"',
            "emptyValue": '""', "nullValue": ""}
NEVER_TEXT = "\x00"


def read_single_csv(spark: SparkSession, path: str, schema: str, line_breaks: bool = True) -> DataFrame:
    """Read back a file that :func:`write_single_csv` wrote.

    A file whose texts hold no ``line_breaks`` is read in parallel.
    """
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").option("multiLine", line_breaks)
            .options(**{**CSV_TEXT, "emptyValue": "", "nullValue": NEVER_TEXT}).csv(path))


def numbered_records(rows: DataFrame) -> DataFrame:
    """Records read from one text file with ``line_no``, their position in it from 1.

    Each block of the file is numbered where it is read; the records of earlier
    blocks are added from one count per block.
    """
    rows = rows.withColumn("_block", F.col("_metadata.file_block_start")).withColumn("_at", F.monotonically_increasing_id())
    blocks = rows.groupBy("_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_block")) - F.col("_n")
    blocks = blocks.select("_block", (earlier - F.col("_first") + 1).alias("_shift"))
    return rows.join(F.broadcast(blocks), "_block").withColumn("line_no", F.col("_at") + F.col("_shift")).drop("_block", "_at", "_shift")


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` as one UTF-8 CSV file with a header row and ISO dates.

    The rows are formatted in parallel into header-less part files (in the
    DataFrame's partition order, so a sorted DataFrame stays sorted); the
    parts are then joined behind one header line by the Hadoop file system,
    a byte copy that never passes rows through Python or a single Spark task.
    The temporary parts, made by this call, are removed afterwards.
    Returns the path of the file.
    """
    out = f"{folder.rstrip('/')}/{file_name}"
    parts = f"{out}/_parts"
    (df.write.mode("errorifexists").option("header", False).option("encoding", "UTF-8")
       .option("dateFormat", "yyyy-MM-dd").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
       .options(**CSV_TEXT)
       .csv(parts))
    fs = _FileSystem(df.sparkSession, out)
    target = f"{out}/{file_name}.csv"
    header = ",".join(_csv_field(c) for c in df.columns) + "\n"
    stream = fs.fs.create(fs.path(target), False)
    try:
        stream.write(bytearray(header.encode("utf-8")))
        io = fs._jvm.org.apache.hadoop.io.IOUtils
        for name in sorted((n for n in fs.list_names(parts) if n.endswith(".csv")), key=_part_number):
            source = fs.fs.open(fs.path(f"{parts}/{name}"))
            try:
                io.copyBytes(source, stream, 1 << 20, False)
            finally:
                source.close()
    finally:
        stream.close()
    fs.fs.delete(fs.path(parts), True)
    return target


def _part_number(name: str) -> int:
    """Partition index of a part file name such as ``part-00012-<id>-c000.csv``."""
    return int(name.split("-")[1])


def _csv_field(name: str) -> str:
    if any(ch in name for ch in ',"\n'):
        return '"' + name.replace('"', '""') + '"'
    return name


def partition_values(folder: str) -> dict[str, str]:
    """Partition columns and values in a folder's name, such as ``year=2024``."""
    return dict(part.split("=", 1) for part in folder.split("/")[1:])
