"""A versioned Parquet warehouse: atomic table and per-period replacement.

Parquet files cannot be replaced in place atomically: an overwrite removes
the old files before the new ones exist, and a failed job leaves an empty
table. Each write therefore goes to a fresh version folder, and a small JSON
manifest names the folders that make up the table. Committing a write is the
creation of the next manifest (``create`` without overwrite, atomic on HDFS
and object stores with conditional writes), so readers see either the old
or the new table, never a mix; a failed write leaves the old manifest, and
the old rows, in place. Nothing is deleted: superseded versions stay on
disk for inspection and can be expired by the operator.

Partitioned tables map each partition value (the date key) to the version
folder that holds it, so one period can be replaced without touching the
others. The manifest also records which request loaded each period, which
makes loads idempotent and lets an interrupted job resume.

Layout::

    <root>/<table>/v=<version>/[_pk=<key>/]part-*.parquet
    <root>/<table>/_manifest/<seq>.json
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boheom import catalog as C

NULL_KEY = "__null__"


class _Fs:
    """Hadoop FileSystem access through the JVM, so any cluster store works."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.gateway = spark.sparkContext._gateway
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        path = self.jvm.org.apache.hadoop.fs.Path(p)
        return path, path.getFileSystem(self.conf)

    def exists(self, p: str) -> bool:
        path, fs = self._path(p)
        return fs.exists(path)

    def list_names(self, p: str) -> list[str]:
        path, fs = self._path(p)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path)]

    def read_text(self, p: str) -> str:
        path, fs = self._path(p)
        stream = fs.open(path)
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, p: str, text: str) -> None:
        """Create a new file with its whole content; fails if it already exists (the commit point).

        The text is written under another name first, so a crash leaves no
        half-written file where readers look.
        """
        path, fs = self._path(p)
        draft, _ = self._path(f"{p}.{uuid.uuid4().hex}.tmp")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        rename = getattr(self.jvm.org.apache.hadoop.fs, "Options$Rename")
        never_overwrite = self.gateway.new_array(rename, 1)
        never_overwrite[0] = rename.NONE
        self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.conf).rename(draft, path, never_overwrite)

    def is_folder(self, p: str) -> bool:
        path, fs = self._path(p)
        return fs.exists(path) and fs.getFileStatus(path).isDirectory()

    def escape(self, value: str) -> str:
        return self.jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(value)

    def unescape(self, value: str) -> str:
        return self.jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(value)


class Warehouse:
    """Tables of the warehouse under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, C.TableSpec] = C.TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.fs = _Fs(spark)

    # -- manifests ---------------------------------------------------------
    def _manifest_dir(self, table: str) -> str:
        return f"{self.root}/{table}/_manifest"

    def manifest(self, table: str) -> dict | None:
        names = [n for n in self.fs.list_names(self._manifest_dir(table)) if n.endswith(".json")]
        if not names:
            return None
        latest = max(names, key=lambda n: int(n.split(".")[0]))
        return json.loads(self.fs.read_text(f"{self._manifest_dir(table)}/{latest}"))

    def _commit(self, table: str, previous: dict | None, parts: dict[str, str], loads: dict) -> dict:
        seq = (previous["seq"] + 1) if previous else 0
        m = {"seq": seq, "table": table, "parts": parts, "loads": loads}
        self.fs.create_text(f"{self._manifest_dir(table)}/{seq:012d}.json", json.dumps(m, ensure_ascii=False))
        return m

    def exists(self, table: str) -> bool:
        return self.manifest(table) is not None

    def create(self, table: str, reset: bool = False) -> None:
        """Declare an empty table; ``reset`` empties an existing one (old versions are kept)."""
        m = self.manifest(table)
        if m is None or reset:
            self._commit(table, m, {}, {})

    # -- reads -------------------------------------------------------------
    def read(self, table: str, keys: list[str] | None = None) -> DataFrame:
        """The current rows of ``table``; ``keys`` limits a partitioned table to some periods."""
        spec = self.tables[table]
        m = self.manifest(table)
        parts = (m or {}).get("parts", {})
        if keys is not None:
            wanted = {NULL_KEY if k is None else k for k in keys}
            parts = {k: v for k, v in parts.items() if k in wanted}
        paths = [f"{self.root}/{table}/{p}" for p in dict.fromkeys(parts.values())]
        if not paths:
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(*paths)

    def loads(self, table: str) -> dict:
        """{period: request_id} of the loads recorded for ``table``."""
        return dict((self.manifest(table) or {}).get("loads", {}))

    # -- writes ------------------------------------------------------------
    def _write_version(self, table: str, df: DataFrame, part: Column | None = None) -> tuple[str, int, list[str]]:
        """Write ``df`` to a fresh version folder; returns (version, rows, partition folders)."""
        spec = self.tables[table]
        version = f"v={uuid.uuid4().hex}"
        data = df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns],
                         *([] if part is None else [part.alias("_part")]))
        helpers = [] if part is None else ["_part"]
        part = None if part is None else F.col("_part")
        counted = F.count(F.lit(1)).alias("n")
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        target = f"{self.root}/{table}/{version}"
        if spec.partition_column is None:
            data.observe(obs, counted).write.mode("errorifexists").parquet(target)
            folders: list[str] = []
        else:
            key = F.coalesce(part if part is not None else F.col(spec.partition_column).cast("string"), F.lit(NULL_KEY))
            # Rebalancing brings a period's rows together and splits large
            # periods, so the number of files follows the amount of data. Spark drops
            # what lies below it if there are no rows, so they are counted above it.
            data.withColumn("_pk", key).hint("rebalance", "_pk").observe(obs, counted).drop(*helpers) \
                .write.mode("errorifexists").partitionBy("_pk").parquet(target)
            folders = [n for n in self.fs.list_names(target) if n.startswith("_pk=")]
        return version, int(obs.get.get("n", 0)), folders

    def replace(self, table: str, df: DataFrame, loads: dict | None = None) -> int:
        """Replace the whole table with ``df`` in one commit; returns the row count."""
        version, n, folders = self._write_version(table, df)
        if self.tables[table].partition_column is None:
            parts = {"*": version}
        else:
            parts = {self.fs.unescape(f[len("_pk="):]): f"{version}/{f}" for f in folders}
        self._commit(table, self.manifest(table), parts, dict(loads or {}))
        return n

    def replace_partitions(self, table: str, df: DataFrame, keys: list[str | None],
                           loads: dict | None = None, part: Column | None = None) -> int:
        """Replace the periods ``keys`` of a partitioned table with the rows of ``df``.

        Every listed period is replaced as a whole, also when ``df`` has no
        row for it (the period becomes empty); other periods keep their rows.
        ``loads`` records which request loaded each period. ``part`` gives the
        key of each row of ``df`` if it isn't the partition column.
        """
        if self.tables[table].partition_column is None:
            raise ValueError(f"{table} is not partitioned")
        version, n, folders = self._write_version(table, df, part)
        written = set(folders)
        previous = self.manifest(table)
        parts = dict((previous or {}).get("parts", {}))
        for k in keys:
            key = NULL_KEY if k is None else k
            folder = f"_pk={self.fs.escape(key)}"
            if folder in written:
                parts[key] = f"{version}/{folder}"
            else:
                parts.pop(key, None)
        merged = dict((previous or {}).get("loads", {}))
        merged.update(loads or {})
        self._commit(table, previous, parts, merged)
        return n
