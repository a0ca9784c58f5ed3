"""Warehouse storage: plain Parquet directories, one per table and batch.

History tables are append-only and partitioned by ``batch_id``.  Keyed tables
(entities, dimensions, fact) are written as a full snapshot per batch under
``<table>/batch_id=N``; a stage with no work writes nothing and readers take the
newest snapshot at or before the batch they want.  Retrying batch N first puts
what an interrupted attempt wrote back to the state before the batch, overwrites
only batch N's directories and reads only earlier batches, so a crash between
two writes is repaired by rerunning the batch, also with other input.  No transaction log is kept: the
``load_log`` partition of a batch is written last and marks it finished.  Readers follow these marks: until
a batch has its own, only the ``Warehouse`` that is writing it sees its rows.

The two tables that grow with the lyrics are split by a hash of the song into
buckets.  A batch writes only the buckets that it changes; its manifest tells
for every bucket which batch holds the newest rows.

A warehouse can branch from another one: it shares the other's batches up to
some point without copying them, and holds its own from there on.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lyricstar.operators.changes import upsert_flagged
from lyricstar.schemas import CHANGES_SUFFIX, HISTORY_TABLES, SNAPSHOT_TABLES, UNKNOWN_ID, layer_of, schema_of
from lyricstar.session import checkpoint_base, ensure_checkpoint_dir

_BATCH_DIR = re.compile(r"^batch_id=(-?\d+)$")
#: Tables that are split into buckets, and the column whose hash gives the bucket.
BUCKETED = {"t_lyrics": "song_id", "fct_lyrics_word_counts": "song_id"}
#: Buckets of a new table. Take more where a bucket would outgrow what a batch should rewrite for one song.
BUCKETS = 32
#: Rows in memory take about so many times their size on disk, as most columns repeat a few values.
COMPRESSION = 20
_MANIFEST = "_buckets.json"
_ORIGIN = "_origin.json"


def session_work_root(spark: SparkSession, name: str, key: str) -> str:
    """A folder under the checkpoint dir private to this application and ``key``."""
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    app = spark.sparkContext.applicationId
    return f"{checkpoint_base(spark)}/lyricstar/{app}/{name}-{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int, int]]:
    """(name, is_dir, size, modification_time) of the entries directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [
        (s.getPath().getName(), bool(s.isDirectory()), int(s.getLen()), int(s.getModificationTime()))
        for s in fs.listStatus(p)
    ]


def _write_json(spark: SparkSession, path: str, value) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(value).encode()))
    finally:
        out.close()


def _read_json(spark: SparkSession, path: str):
    """The value of a small JSON file, or None if there is no such file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    source = fs.open(p)
    try:
        return json.loads(bytes(source.readAllBytes()))
    finally:
        source.close()


def plan_for_large_tables(spark: SparkSession) -> None:
    """Settings with which Spark plans joins of a warehouse's tables so that they work at any size.

    By their size on disk, millions of lyric rows would pass for a small table and
    be gathered on the driver to be sent to every executor. So files count as
    compressed, unless the session has a factor of its own.

    Joins of a branch's histories fail ("Can't zip RDDs with unequal numbers of
    partitions") where Spark takes the parts of a union for partitioned alike. So
    it has to deal out their rows anew.
    """
    factor = "spark.sql.sources.fileCompressionFactor"
    if float(spark.conf.get(factor)) == 1:
        spark.conf.set(factor, str(COMPRESSION))
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])


def _bucket(column: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def _buckets_of(rows: DataFrame, column: str, buckets: int) -> list[int]:
    """The buckets that hold the rows' songs, at most ``buckets`` numbers."""
    return sorted(r.bucket for r in rows.select(_bucket(column, buckets).alias("bucket")).distinct().collect())


class Warehouse:
    """Paths and reads/writes of one warehouse rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.open_batch: int | None = None  # the batch being written through this object
        plan_for_large_tables(spark)
        origin = _read_json(spark, f"{self.root}/{_ORIGIN}")
        #: The warehouse that this one branched from, and the last batch that both share.
        self.origin = Warehouse(spark, origin["root"], buckets) if origin else None
        self.shared = origin["shared"] if origin else -1

    def branch(self, root: str, shared: int) -> Warehouse:
        """A warehouse at ``root`` with this one's batches up to ``shared``, which stay where they are."""
        origin = {"root": self.root, "shared": shared}
        found = _read_json(self.spark, f"{root.rstrip('/')}/{_ORIGIN}")
        if found is None:
            _write_json(self.spark, f"{root.rstrip('/')}/{_ORIGIN}", origin)
        elif found != origin:
            raise ValueError(f"{root} is a branch of {found['root']} after batch {found['shared']}")
        return Warehouse(self.spark, root, self.buckets)

    # paths -----------------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/{layer_of(table)}/{table}"

    def batch_path(self, table: str, batch_id: int) -> str:
        if self.origin is not None and batch_id <= self.shared:
            return self.origin.batch_path(table, batch_id)
        return f"{self.table_path(table)}/batch_id={batch_id}"

    # batches ---------------------------------------------------------------
    def batches(self, table: str) -> list[int]:
        """Batches with a finished (``_SUCCESS``) directory for ``table``."""
        out = [b for b in self.origin.batches(table) if b <= self.shared] if self.origin else []
        for name, is_dir, _, _ in list_dir(self.spark, self.table_path(table)):
            m = _BATCH_DIR.match(name)
            if is_dir and m and path_exists(self.spark, f"{self.table_path(table)}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def readable_batches(self) -> set[int]:
        """Finished batches, and the one that this object is writing."""
        return {*self.batches("load_log")} | ({self.open_batch} - {None})

    def snapshot_batch(self, table: str, upto: int) -> int | None:
        found = [b for b in self.batches(table) if b <= upto]
        if table.removesuffix(CHANGES_SUFFIX) in SNAPSHOT_TABLES:
            readable = self.readable_batches()
            found = [b for b in found if b in readable]
        return found[-1] if found else None

    def finished_batches(self) -> list[int]:
        return [b for b in self.batches("load_log") if b > 0]

    def is_finished(self, batch_id: int) -> bool:
        return batch_id in self.finished_batches()

    # reads -----------------------------------------------------------------
    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], schema_of(table))

    def snapshot(self, table: str, upto: int) -> DataFrame:
        """State of a keyed table after batch ``upto`` (newest snapshot at or before it)."""
        b = self.snapshot_batch(table, upto)
        if b is None:
            return self.empty(table)
        if table in BUCKETED and (held := self._manifest(table, b)) is not None:
            return self._read_buckets(table, held, range(len(held)))
        return self.spark.read.schema(schema_of(table)).parquet(self.batch_path(table, b))

    def snapshot_of(self, table: str, upto: int, rows: DataFrame) -> DataFrame:
        """The buckets of a table after batch ``upto`` that can hold the songs in ``rows``."""
        b = self.snapshot_batch(table, upto)
        held = None if b is None else self._manifest(table, b)
        if held is None:
            return self.snapshot(table, upto)
        return self._read_buckets(table, held, _buckets_of(rows, BUCKETED[table], len(held)))

    def _manifest(self, table: str, batch_id: int) -> list[int | None] | None:
        """For each bucket the batch that holds its rows; None for a table that isn't split yet."""
        return _read_json(self.spark, f"{self.batch_path(table, batch_id)}/{_MANIFEST}")

    def _read_buckets(self, table: str, held: list[int | None], buckets: Sequence[int]) -> DataFrame:
        paths = [f"{self.batch_path(table, held[k])}/bucket={k}" for k in buckets if held[k] is not None]
        return self.spark.read.schema(schema_of(table)).parquet(*paths) if paths else self.empty(table)

    def given_ids(self, table: str, id_col: str, code_col: str, upto: int) -> DataFrame:
        """Ids that codes have, or once had in the warehouse that this one branched from."""
        own = self.snapshot(table, upto).where(F.col(id_col) != F.lit(UNKNOWN_ID)).select(id_col, code_col)
        if self.origin is None:
            return own
        newest = max(self.origin.batches("load_log"))
        return own.unionByName(self.origin.given_ids(table, id_col, code_col, newest)).distinct()

    def history(self, table: str, upto: int | None = None, after: int | None = None) -> DataFrame:
        """Rows of an append-only table with ``batch_id``; filters prune partitions."""
        schema = with_batch(schema_of(table))
        if path_exists(self.spark, self.table_path(table)):
            df = self.spark.read.schema(schema).parquet(self.table_path(table))
        else:
            df = self.spark.createDataFrame([], schema)
        if self.origin is not None:
            df = self.origin.history(table, upto=self.shared).unionByName(df)
        if table != "load_log":
            df = df.where(F.col("batch_id") <= F.lit(max(self.readable_batches(), default=-1)))
        if upto is not None:
            df = df.where(F.col("batch_id") <= F.lit(upto))
        if after is not None:
            df = df.where(F.col("batch_id") > F.lit(after))
        return df

    def current(self, table: str) -> DataFrame:
        """A table replaced on every load (the raw src_* tables)."""
        path = self.table_path(table)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.empty(table)
        return self.spark.read.schema(schema_of(table)).parquet(path)

    # writes ----------------------------------------------------------------
    def write_batch(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Write (replacing) the batch's directory of ``table`` and read it back."""
        cols = schema_of(table).fieldNames()
        df.select(*cols).write.mode("overwrite").parquet(self.batch_path(table, batch_id))
        return self.spark.read.schema(schema_of(table)).parquet(self.batch_path(table, batch_id))

    def merge_batch(
        self, changes: DataFrame, table: str, keys: Sequence[str], batch_id: int
    ) -> tuple[int, int]:
        """Upsert stored ``changes`` into a bucketed table; returns how many rows were inserted and updated.

        Only the buckets concerned are read and written. ``changes`` holds one row per
        key. Rows are counted while they are written, so that the table is joined once.
        """
        b = self.snapshot_batch(table, batch_id - 1)
        held = None if b is None else self._manifest(table, b)
        if held is None:  # not split yet: every bucket is written
            before, held = self.snapshot(table, batch_id - 1), [None] * self.buckets
        else:
            before = self._read_buckets(table, held, _buckets_of(changes, BUCKETED[table], len(held)))
        path = self.batch_path(table, batch_id)
        bucket = _bucket(BUCKETED[table], len(held))
        rows = upsert_flagged(before, changes, keys).withColumn("bucket", bucket).hint("rebalance", F.col("bucket"))
        counts = Observation()
        # Counted by the tasks that write, since those count once even if they are repeated.
        counted = rows.observe(
            counts, F.count_if(F.col("_change") == "I").alias("inserted"), F.count_if(F.col("_change") == "U").alias("updated")
        )
        counted.drop("_change").write.partitionBy("bucket").mode("overwrite").parquet(path)
        written = {name for name, is_dir, _, _ in list_dir(self.spark, path) if is_dir}
        now = [batch_id if f"bucket={k}" in written else held[k] for k in range(len(held))]
        _write_json(self.spark, f"{path}/{_MANIFEST}", now)
        return counts.get["inserted"], counts.get["updated"]

    def undo_batch(self, batch_id: int) -> list[str]:
        """Take back what an unfinished attempt at a batch has written; returns the tables concerned.

        Histories and changes become empty and snapshots equal the one before, so
        that a stage which has nothing to do this time leaves no trace of the attempt.
        """
        tables = [t for t in HISTORY_TABLES if t != "load_log"]
        tables += [t + suffix for t in SNAPSHOT_TABLES for suffix in ("", CHANGES_SUFFIX)]
        found = [t for t in tables if path_exists(self.spark, self.batch_path(t, batch_id))]
        for table in found:
            last = self.snapshot_batch(table, batch_id - 1) if table in BUCKETED else None
            if last is not None and (held := self._manifest(table, last)) is not None:
                self.write_batch(self.empty(table), table, batch_id)
                _write_json(self.spark, f"{self.batch_path(table, batch_id)}/{_MANIFEST}", held)
                continue
            before = self.snapshot(table, batch_id - 1) if table in SNAPSHOT_TABLES else self.empty(table)
            self.write_batch(before, table, batch_id)
        return found

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Empty and reload a table that keeps no history."""
        cols = schema_of(table).fieldNames()
        df.select(*cols).write.mode("overwrite").parquet(self.table_path(table))
        return self.spark.read.schema(schema_of(table)).parquet(self.table_path(table))
