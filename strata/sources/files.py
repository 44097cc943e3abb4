"""File sources and sinks, upserts and a versioned table store.

Sinks never overwrite a path that the same job reads: a job that replaces
or upserts a table writes a new version folder and only then makes it the
current one, so a failure mid-write leaves the previous version intact.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import ensure_dir, settle

# ------------------------------------------------------------------ CSV


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite", by: Sequence[str] = ()) -> str:
    """Write headed CSV without an index column; values are quoted where needed and never trimmed.

    Lists and structs have no CSV form, so encode them to JSON text first. ``by`` names columns that give each of
    their values a folder; overwriting then replaces only the folders that ``df`` has rows for.
    """
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
    if nested:
        raise ValueError(f"encode nested columns to JSON text before writing CSV: {nested}")
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    (writer.option("partitionOverwriteMode", "dynamic").partitionBy(*by) if by else writer).csv(path)
    return path


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read headed CSV, with a declared schema (or inferred types when none is given)."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


# ------------------------------------------------------------------ JSON


def sink_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write JSON Lines, keeping null fields; timestamps as ISO text in UTC."""
    (df.write.mode(mode).option("ignoreNullFields", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
    return path


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return (spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("mode", "FAILFAST").json(path))


def sink_json_documents(df: DataFrame, path: str, key: str, document: str, by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write JSON objects into files that hold one ``{key: document}`` object each, in ascending order of the key.

    ``by`` names the columns that tell the files apart. Each file is put together in one task, so choose them such
    that a file stays small.
    """
    listed = F.to_json(F.array(F.col(key).cast("string")))  # quotes the key, within brackets
    entry = F.concat(F.substr(listed, F.lit(2), F.length(listed) - 2), F.lit(":"), F.col(document))
    files = df.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(F.col(key), entry.alias("entry")))).alias("_all"))
    text = F.array_join(F.transform("_all", lambda e: e["entry"]), ",")
    writer = files.select(*by, F.concat(F.lit("{"), text, F.lit("}")).alias("value")).write.mode(mode)
    (writer.partitionBy(*by) if by else writer).text(path)
    return path


def scan_json_documents(spark: SparkSession, path: str, key: str = "key", value: str = "document") -> DataFrame:
    """Read files holding one ``{id: document}`` object each: one row per entry, with its place in the file.

    Documents are compact JSON text with their keys in the order sent. Columns named by folders (``date=...``)
    come along. Each file is one record (``wholetext``), so a single huge file is read by
    one task; write many small ones, as ``sink_json_documents`` does, for parallel reads.
    """
    raw = spark.read.text(path, wholetext=True).withColumn("_file", F.input_file_name())
    named = [F.col(f"`{c}`") for c in raw.columns if c != "value"]
    return raw.select(F.posexplode(F.from_json("value", "map<string,string>")).alias("position", key, value), *named).select(
        key, value, "position", *named)


# ------------------------------------------------------------------ folders of tables


def scan_table_folder(spark: SparkSession, folder: str, schemas: dict[str, T.StructType | str],
                      null_token: str = "None") -> tuple[dict[str, DataFrame], list[str]]:
    """Load each known table from ``<folder>/<name>`` (CSV); report and skip the missing ones.

    Text equal to ``null_token`` reads as null. Returns the loaded tables and
    the names that were missing.
    """
    from strata.operators.relational import null_tokens

    loaded, missing = {}, []
    for name, schema in schemas.items():
        path = f"{folder.rstrip('/')}/{name}"
        if not path_exists(spark, path):
            missing.append(name)
            continue
        loaded[name] = null_tokens(scan_csv(spark, path, schema), [null_token])
    return loaded, missing


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# ------------------------------------------------------------------ dated snapshots


def sink_dated_snapshot(df: DataFrame, path: str, date_col: str = "snapshot_date", dates: DataFrame | None = None) -> str:
    """Write rows partitioned by date, replacing the dates present in ``df`` and those in ``dates``.

    A date that ends up without rows is written as one row of nulls, which
    ``read_snapshot`` leaves out.
    """
    if dates is not None:
        empty = dates.select(date_col).distinct().join(df.select(date_col).distinct(), date_col, "left_anti")
        df = df.unionByName(empty, allowMissingColumns=True)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))
    return path


def read_snapshot(spark: SparkSession, path: str, date: str | None = None, date_col: str = "snapshot_date") -> DataFrame:
    """Read one dated snapshot (partition-pruned), or every date when ``date`` is None."""
    df = spark.read.parquet(path)
    df = df.where(F.greatest(F.lit(False), *[F.col(c).isNotNull() for c in df.columns if c != date_col]))
    return df.where(F.col(date_col) == F.lit(date).cast("date")) if date else df


# ------------------------------------------------------------------ upsert


def upsert_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys, overwrite existing ones, keep the rest.

    Columns the source lacks keep their old values for updated keys. The
    source must hold one row per key (pick it with ``pick_per_key`` first).
    """
    keys = list(keys)
    missing = [c for c in target.columns if c not in source.columns]
    if not missing:
        kept = target.join(source.select(*keys), keys, "left_anti")
        return kept.unionByName(source.select(*target.columns), allowMissingColumns=True)
    old = target.select(*keys, *missing)
    updated = source.join(old, keys, "left")
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(updated.select(*target.columns, *[c for c in source.columns if c not in target.columns]),
                            allowMissingColumns=True)


def conform_schema(df: DataFrame, schema: T.StructType | str, strict: bool = False) -> DataFrame:
    """Fit rows to a declared table (a ``StructType`` or DDL text): cast, order columns, fill absent
    ones with null. ``strict`` uses ANSI casts (fail on bad values); otherwise ``try_cast``.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f"`{f.name}`")
            cols.append((c.cast(f.dataType) if strict else c.try_cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


# ------------------------------------------------------------------ versioned tables


class TableStore:
    """Tables as versioned Parquet folders: ``<root>/<name>/v=<n>``.

    ``write`` always lands a new version and then marks it complete, so a
    table can be replaced with a result computed from itself, and a failed
    write leaves the previous version current. ``read`` returns the latest
    complete version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        ensure_dir(self.root)

    def versions(self, name: str, complete_only: bool = True) -> list[int]:
        folder = f"{self.root}/{name}"
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(folder)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        out = []
        for st in fs.listStatus(hpath):
            m = re.fullmatch(r"v=(\d+)", st.getPath().getName())
            if m and (not complete_only or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
                out.append(int(m.group(1)))
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def path(self, name: str) -> str | None:
        v = self.versions(name)
        return f"{self.root}/{name}/v={v[-1]}" if v else None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The latest complete version, or the one numbered ``version``."""
        p = self.path(name) if version is None else f"{self.root}/{name}/v={version}"
        if p is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        return self.spark.read.parquet(p)

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def write(self, name: str, df: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
        # Number past every folder, complete or not: a write that died half-way is never reused or read.
        versions = self.versions(name, complete_only=False)
        nxt = (versions[-1] + 1) if versions else 1
        target = f"{self.root}/{name}/v={nxt}"
        writer = df.write.mode("errorifexists")
        parts = list(partition_by)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def append(self, name: str, df: DataFrame, load_id: str) -> DataFrame:
        """Add rows to the current version as the load ``load_id``; other loads' files stay as they are.

        The table gains a column ``load_id``. Repeating a load replaces the rows that it wrote before.
        """
        target = self.path(name) or f"{self.root}/{name}/v=1"
        rows = df.withColumn("load_id", F.lit(f"load-{load_id}"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(target))
        if not self.exists(name):  # replacing partitions leaves no completion mark
            mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/_SUCCESS")
            mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()
        return self.spark.read.schema(rows.schema).parquet(target)


class BucketedTable:
    """A keyed table of a store whose loads write only the hash buckets that they change.

    Each version holds whole buckets, and a reader takes every bucket from the newest version that has it. So a small
    load into a large table costs a few buckets, and a load that fails leaves the table as it was. One task writes a
    bucket: choose ``buckets`` so that each stays within a few files' size. The number is fixed with the first load.
    """

    def __init__(self, store: TableStore, name: str, keys: Sequence[str], buckets: int = 64):
        self.store, self.name, self.keys, self.buckets = store, name, list(keys), buckets
        self.column = f"bucket_of_{buckets}"

    def bucket_paths(self, version: int | None = None) -> dict[int, str]:
        """The folder that holds each bucket now, or held it at ``version``."""
        jvm, conf = self.store.spark.sparkContext._jvm, self.store.spark.sparkContext._jsc.hadoopConfiguration()
        found: dict[int, str] = {}
        for v in reversed(self.store.versions(self.name)):
            if version is not None and v > version:
                continue
            folder = jvm.org.apache.hadoop.fs.Path(f"{self.store.root}/{self.name}/v={v}")
            for entry in folder.getFileSystem(conf).listStatus(folder):
                label = entry.getPath().getName()
                if label.startswith(f"{self.column}="):
                    found.setdefault(int(label.split("=")[1]), f"{self.store.root}/{self.name}/v={v}/{label}")
                elif not label.startswith(("_", ".")):
                    raise ValueError(f"table {self.name} is not kept in {self.buckets} buckets")
            if len(found) == self.buckets:
                break
        return found

    def _read(self, paths: Iterable[str], like: DataFrame) -> DataFrame:
        paths = list(paths)
        if not paths:
            return like.limit(0)
        return self.store.spark.read.option("mergeSchema", "true").parquet(*paths)

    def read(self, like: DataFrame, version: int | None = None) -> DataFrame:
        """All rows; a table without any has the columns of ``like``."""
        return self._read(self.bucket_paths(version).values(), like)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert new keys and replace known ones (see :func:`upsert_by_key`); returns the table read back.

        Rows that the table holds already change nothing, so a repeated load writes no bucket.
        """
        paths = self.bucket_paths()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        fresh = rows
        if paths:
            known = self._read(paths.values(), rows)
            if set(rows.columns) <= set(known.columns):
                fresh = rows.subtract(known.select(*rows.columns))
        fresh = settle(fresh)
        touched = [r[0] for r in fresh.select(bucket).distinct().collect()]  # at most one row for each bucket
        if touched or not self.store.exists(self.name):
            old = [paths[b] for b in touched if b in paths]
            merged = upsert_by_key(self._read(old, fresh), fresh, self.keys) if old else fresh
            self.store.write(self.name, merged.withColumn(self.column, bucket).repartition(self.column), [self.column])
        return self.read(rows)
