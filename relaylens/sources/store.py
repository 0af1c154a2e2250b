"""Stored tables on a shared file system: append-new, upsert and replace.

Parquet has no in-place update, so each table is a folder of versions
(``v000001``, ``v000002``, ...).  Readers take the newest version whose write
committed (it holds ``_SUCCESS``).  Appends add files to the current version;
upserts and replacements write a whole new version, so a reader never sees a
half-written table.  One writer per table is assumed.

A table may have a layout, which cuts it into folders by expressions over its key, such
as the chain and a range of ids.  A batch then reads, compares and rewrites only the
folders that its own rows belong to, whatever the size of the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


MOST_PARTS = 500  # folders named in a filter; a batch that touches more reads the whole table
MOST_REPEATED = 1_000_000  # codes of repeated keys that are broadcast; more are joined by shuffle


class TableStore:
    """The stored tables under ``root``.

    ``layouts`` maps a table to its folder columns and their SQL expressions.  Copies of a row
    must agree in them, as must the rows that ``near`` is asked for.
    """

    def __init__(self, spark: SparkSession, root: str, layouts: dict[str, dict[str, str]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layouts = layouts or {}
        self._schemas: dict[str, T.StructType] = {}
        self._bucketed: dict[str, str] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _versions(self, name: str) -> list[str]:
        base = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            v = status.getPath().getName()
            if status.isDirectory() and v.startswith("v") and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                found.append(v)
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def _scan(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        """A version's rows under its own columns, which stand beside the files: without rows there may be no file."""
        if schema is None and path not in self._schemas:
            stream = self._fs.open(self._Path(f"{path}.schema"))
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            self._schemas[path] = T.StructType.fromJson(json.loads(text))
        return self.spark.read.schema(schema or self._schemas[path]).parquet(path)

    def _write(self, name: str, rows: DataFrame, mode: str, path: str) -> None:
        layout = self.layouts.get(name, {})
        rows = rows.withColumns({c: F.expr(e) for c, e in layout.items()})
        if mode == "errorifexists":
            stream = self._fs.create(self._Path(f"{path}.schema"))
            stream.write(bytearray(rows.schema.json().encode()))
            stream.close()
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        (writer.partitionBy(*layout) if layout else writer).parquet(path)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.current_path(name)
        if path is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self._scan(path, schema).drop(*self.layouts.get(name, {}))

    def _parts(self, name: str, rows: DataFrame) -> list[tuple] | None:
        """The folders of ``name`` that ``rows`` belong to; None if they are too many to name."""
        found = rows.select(*[F.expr(e).alias(c) for c, e in self.layouts[name].items()]).distinct().limit(MOST_PARTS + 1).collect()
        return None if len(found) > MOST_PARTS else [tuple(x) for x in found]

    def near(self, name: str, rows: DataFrame) -> DataFrame | None:
        """The stored rows in the folders that ``rows`` belong to, all others being skipped by a partition filter.

        ``rows`` needs only the columns that the table's layout is made of.
        """
        path, layout = self.current_path(name), self.layouts.get(name, {})
        if path is None:
            return None
        stored, parts = self._scan(path), self._parts(name, rows) if layout else None
        if parts is not None:
            own = [reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(layout, part, strict=True)]) for part in parts]
            stored = stored.where(reduce(or_, own, F.lit(False)))
        return stored.drop(*layout)

    def rewrite(self, name: str, near: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in place of the stored rows ``near``, as the method of that name returned them.

        Only those folders are written again, each swapped as a whole once every task has finished.  A table without
        layout, or one that loses a folder's last row, gets a new version.
        """
        parts = self._parts(name, near) if name in self.layouts else None
        if parts is not None and set(parts) == set(self._parts(name, rows) or ()):
            self._write(name, rows, "overwrite", self.current_path(name))
            return
        if parts is not None:
            layout = self.layouts[name]
            inside = reduce(or_, [reduce(and_, [F.expr(e).eqNullSafe(F.lit(v)) for e, v in zip(layout.values(), part, strict=True)]) for part in parts], F.lit(False))
            rows = self.read(name).where(~inside).unionByName(rows)
        self.replace(name, rows)

    def replace_parts(self, name: str, rows: DataFrame) -> None:
        """Put ``rows`` in place of all stored rows of the folders they belong to; other folders are not touched."""
        path = self.current_path(name)
        if path is None:
            self.replace(name, rows)
        else:
            self._write(name, rows, "overwrite", path)

    def _next_path(self, name: str) -> str:
        versions = self._versions(name)
        n = int(versions[-1][1:]) + 1 if versions else 1
        return f"{self.root}/{name}/v{n:06d}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's new version (truncate-and-insert)."""
        path = self._next_path(name)
        self._write(name, df, "errorifexists", path)
        return self.read(name, df.schema)

    def replace_in_buckets(self, name: str, df: DataFrame, key: list[str]) -> DataFrame:
        """Like ``replace``, for a table that many runs join by ``key``: it lies in buckets, so a join shuffles only its other side.

        Spark finds buckets by its catalog, where the table gets a name of its own; ``forget`` takes it out again.
        """
        path, table = self._next_path(name), f"{name}_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.format("parquet").bucketBy(buckets, *key).option("path", path).saveAsTable(table)
        self._bucketed[name] = table
        return self.spark.table(table)

    def forget(self, name: str) -> None:
        """Take a table in buckets out of Spark's catalog; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._bucketed.pop(name)}")

    def append_new(self, name: str, batch: DataFrame, key: list[str]) -> int:
        """Insert only rows whose key is not stored yet: the stored row wins.

        ``batch`` must hold one row per key.  Reloading the same batch adds
        nothing.  Returns the number of rows inserted, observed during the
        write itself rather than by a second pass.  With a layout, only the stored
        keys of the batch's own folders are compared; the batch is stored
        as ``new_<name>`` first, so that it is computed once.
        """
        if name in self.layouts:
            batch = self.replace(f"new_{name}", batch)
        return self.insert(name, self._not_among(self.near(name, batch), batch, key))

    def append_once(self, name: str, rows: DataFrame, key: list[str], choose: Callable[[DataFrame], DataFrame]) -> int:
        """Like ``append_new`` for rows whose keys seldom repeat, in the batch or in the table.

        Where a key repeats in the batch, ``choose`` leaves one of its rows.  A short code of every key tells which
        may be repeated.  Only their rows are compared and shuffled; all others go straight into the table.
        """
        stored, code = self.near(name, rows), F.xxhash64(*key).alias("_code")
        codes = rows.select(code) if stored is None else rows.select(code).union(stored.select(code))
        repeated = self.replace(f"repeated_{name}", codes.groupBy("_code").count().where("count > 1").select("_code"))
        if repeated.count() <= MOST_REPEATED:
            repeated = F.broadcast(repeated)
        coded = rows.select("*", code)
        again = choose(coded.join(repeated, "_code", "left_semi").drop("_code"))
        if stored is not None:
            stored = stored.select(*key, code).join(repeated, "_code", "left_semi")
        once = coded.join(repeated, "_code", "left_anti").drop("_code")
        return self.insert(name, once.unionByName(self._not_among(stored, again, key)))

    @staticmethod
    def _not_among(stored: DataFrame | None, rows: DataFrame, key: list[str]) -> DataFrame:
        """The rows whose key no stored row has; null equals null."""
        if stored is None:
            return rows
        stored = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in key])
        return rows.join(stored, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in key]), "left_anti")

    def insert(self, name: str, new: DataFrame) -> int:
        """Add rows as they are; returns their number, observed during the write."""
        current = self.current_path(name)
        path, mode = (self._next_path(name), "errorifexists") if current is None else (current, "append")
        seen = Observation(f"inserted_{name}_{uuid.uuid4().hex[:8]}")
        self._write(name, new.observe(seen, F.count(F.lit(1)).alias("n")), mode, path)
        return int(seen.get.get("n", 0))

    def upsert(self, name: str, batch: DataFrame, key: list[str]) -> DataFrame:
        """New rows win on a repeated key; written as a new version."""
        old = self.read(name)
        if old is None:
            return self.replace(name, batch)
        merged = old.join(batch.select(*key), key, "left_anti").select(*old.columns).unionByName(batch)
        return self.replace(name, merged)

    def append(self, name: str, batch: DataFrame) -> DataFrame:
        """Append rows as they are (repeats kept)."""
        current = self.current_path(name)
        if current is None:
            return self.replace(name, batch)
        self._write(name, batch, "append", current)
        return self.read(name)

