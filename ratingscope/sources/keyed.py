"""Tables with a primary key, kept as Parquet folders that outlive the session.

A load writes its own rows only, as a new part, and then publishes the table's
new list of parts with one atomic rename. Readers in any session follow the
latest list, so they see a load whole or not at all, and a load that fails
leaves the table as it was. Rows that compete for a key are resolved on read;
:meth:`KeyedTable.compact` rewrites the parts as one. One writer per table is
assumed; a second one at the same moment fails rather than overwrite a load.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folders written by this process; nothing else is ever removed.
_written: set[str] = set()
# By location, the parts that the last automatic compaction replaced; open reads may still need them.
_replaced: dict[str, list[str]] = {}
MOST_PARTS = 32


class KeyedTable:
    """A stored table holding one row per ``key``.

    ``winner`` orders the rows competing for a key (greatest wins); without it
    the key covers the whole row and a load is a set union. Loading the same
    rows again changes nothing. ``cluster_by`` range-partitions and sorts each
    part by those columns, so Parquet min/max statistics let a lookup on them
    skip every file and row group that cannot hold the value.
    """

    def __init__(self, spark: SparkSession, name: str, schema: T.StructType, key: Sequence[str], location: str,
                 winner: Sequence[str] | None = None, cluster_by: Sequence[str] | None = None):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.key = list(key)
        self.location = location.rstrip("/")
        self.winner = list(winner or [])
        self.cluster_by = list(cluster_by or [])

    def _path(self, name: str):
        """A Hadoop path below the location, and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _latest(self, version: int | None = None) -> tuple[int, list[str] | None]:
        """Number and parts of a published version, by default the latest; no parts list if there is no table."""
        folder, files = self._path("versions")
        if not files.exists(folder):
            return 0, None
        numbers = [int(name[:-5]) for status in files.listStatus(folder)
                   if (name := status.getPath().getName()).endswith(".json") and name[:-5].isdigit()]
        if not numbers:
            return 0, None
        number = max(numbers) if version is None else version
        path, files = self._path(f"versions/{number:012d}.json")
        stream = files.open(path)
        try:
            return number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, number: int, parts: list[str] | None) -> None:
        """Make ``parts`` the version after ``number``."""
        draft, files = self._path(f"versions/{uuid.uuid4().hex}.draft")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(parts).encode()))
        stream.close()
        final, _ = self._path(f"versions/{number + 1:012d}.json")
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"{self.location} was changed by another writer; load again")

    def _free(self, parts: Sequence[str]) -> None:
        """Remove replaced parts that this process wrote; those of earlier runs stay."""
        for part in parts:
            path, files = self._path(part)
            if str(path) in _written:
                files.delete(path, True)
                _written.discard(str(path))

    def _write(self, rows: DataFrame) -> str:
        part = f"part-{uuid.uuid4().hex[:16]}"
        if self.cluster_by:
            # The key follows the clustering columns in the ranges so that a clustering column
            # with few values (a star rating) still splits into as many tasks as the data needs.
            rows = rows.repartitionByRange(*self.cluster_by, *self.key).sortWithinPartitions(*self.cluster_by)
        _written.add(str(self._path(part)[0]))
        rows.write.mode("errorifexists").parquet(f"{self.location}/{part}")
        return part

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        columns = [f.name for f in self.schema.fields]
        if not self.winner:
            return rows.distinct()
        order = self.winner + [c for c in columns if c not in self.key and c not in self.winner]
        best = rows.groupBy(*self.key).agg(F.max(F.struct(*order)).alias("__best"))
        return best.select(*[F.col(c) if c in self.key else F.col("__best")[c].alias(c) for c in columns])

    def create(self) -> KeyedTable:
        """Create the table if it does not exist; stored rows stay."""
        number, parts = self._latest()
        if parts is None:
            self._publish(number, [])
        return self

    def exists(self) -> bool:
        return self._latest()[1] is not None

    def version(self) -> int:
        """Number of the latest version; every load, compaction and truncation publishes one."""
        return self._latest()[0]

    def read(self, version: int | None = None) -> DataFrame:
        """The current rows, one per key, or those of an earlier version whose files have not been freed."""
        parts = self._latest(version)[1]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).parquet(*[f"{self.location}/{part}" for part in parts])
        return stored if len(parts) == 1 else self._one_per_key(stored)

    def load(self, rows: DataFrame) -> KeyedTable:
        """Upsert ``rows``; only they are written.

        Many small parts are compacted now and then. The replaced ones are freed
        by the compaction after, so reads that began before it still find them.
        """
        number, parts = self._latest()
        new = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        parts = [*(parts or []), self._write(self._one_per_key(new))]
        self._publish(number, parts)
        if len(parts) > MOST_PARTS:
            self._publish(number + 1, [self._write(self.read())])
            self._free(_replaced.pop(self.location, []))
            _replaced[self.location] = parts
        return self

    def changes(self, since: int, until: int, columns: Sequence[str], keys: DataFrame) -> DataFrame:
        """What became of the rows of ``keys`` from version ``since`` to ``until``: the key and ``change``.

        A change is ``added``, ``removed``, ``changed`` (another value in one of
        ``columns``; nulls are equal) or ``unchanged``.
        """
        old, new = (self.read(version).join(keys, self.key, "left_semi").select(*self.key, F.struct(*columns).alias(side))
                    for version, side in ((since, "__old"), (until, "__new")))
        change = (F.when(F.col("__old").isNull(), "added").when(F.col("__new").isNull(), "removed")
                  .when(F.col("__old").eqNullSafe(F.col("__new")), "unchanged").otherwise("changed"))
        return old.join(new, self.key, "full").select(*self.key, change.alias("change"))

    def compact(self) -> KeyedTable:
        """Rewrite all parts as one and free the old ones; earlier reads must have finished."""
        number, parts = self._latest()
        if parts and len(parts) > 1:
            self._publish(number, [self._write(self.read())])
            self._free(parts + _replaced.pop(self.location, []))
        return self

    def lookup(self, **values) -> DataFrame:
        """Rows whose columns equal the given values."""
        found = self.read()
        for column, value in values.items():
            found = found.where(F.col(column) == F.lit(value))
        return found

    def truncate(self) -> KeyedTable:
        """Remove every row and free the files."""
        number, parts = self._latest()
        self._publish(number, [])
        self._free((parts or []) + _replaced.pop(self.location, []))
        return self

    def drop(self) -> None:
        """Remove the table and free its files; it can be created again."""
        number, parts = self._latest()
        if parts is not None:
            self._publish(number, None)
            self._free(parts + _replaced.pop(self.location, []))


def table_name(prefix: str, location: str) -> str:
    """A table name unique to a storage location."""
    return f"{prefix}_{hashlib.sha1(location.encode('utf-8')).hexdigest()[:12]}"
