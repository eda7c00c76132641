"""Exactly-once folder writes on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder (and its parents) if absent."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    p, fs = _fs(spark, path)
    fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, which readers find whole or not at all."""
    staging = f"{path}-staging-{uuid.uuid4().hex[:12]}"
    src, fs = _fs(spark, staging)
    fs.mkdirs(src.getParent())
    out = fs.create(src, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(src, _fs(spark, path)[0]):
        raise RuntimeError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder, in order; none if it is absent."""
    p, fs = _fs(spark, folder)
    return sorted(x.getPath().getName() for x in fs.listStatus(p)) if fs.exists(p) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def set_aside(spark: SparkSession, path: str, other: str) -> None:
    """Rename a folder to a name that is not taken."""
    src, fs = _fs(spark, path)
    if not fs.rename(src, _fs(spark, other)[0]):
        raise RuntimeError(f"could not move {path} to {other}")


def move_into_place(spark: SparkSession, staging: str, final: str) -> bool:
    """Rename ``staging``, a folder that this run wrote, to ``final``.

    False if another writer's folder was there first. Some file systems then
    move ours inside it, where its rows would count twice; that copy is removed.
    """
    dst, fs = _fs(spark, final)
    src, _ = _fs(spark, staging)
    fs.mkdirs(dst.getParent())
    moved = bool(fs.rename(src, dst))
    nested, _ = _fs(spark, f"{final}/{src.getName()}")
    if fs.exists(nested):
        fs.delete(nested, True)
        return False
    if not moved and not fs.exists(dst):
        raise RuntimeError(f"could not move {staging} to {final}")
    return moved


def write_once(df: DataFrame, final: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` as Parquet to ``final`` unless it is already there.

    Rows go to a fresh staging folder first, which is renamed to ``final``
    only after Spark committed every file, so ``final`` is either absent or
    complete; a retried micro-batch finds it and writes nothing. Returns
    True when this call wrote it.
    """
    spark = df.sparkSession
    if exists(spark, final):
        return False
    staging = f"{final}-staging-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    return move_into_place(spark, staging, final)


def read_parts(spark: SparkSession, root: str, schema, names: set[str] | None = None) -> DataFrame:
    """Complete part folders under ``root`` (staging folders excluded), all
    of them or only those whose folder name is in ``names``."""
    parts = _complete_parts(spark, root) if exists(spark, root) else []
    if names is not None:
        parts = [p for p in parts if p.rstrip("/").rsplit("/", 1)[-1] in names]
    if not parts:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(*parts)
    )


def _complete_parts(spark: SparkSession, root: str) -> list[str]:
    p, fs = _fs(spark, root)
    return [
        str(s.getPath().toString())
        for s in fs.listStatus(p)
        if s.isDirectory() and "-staging-" not in s.getPath().getName() and not s.getPath().getName().startswith("_")
    ]


def latest_part(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """The newest complete part folder under ``root`` (by name), optionally
    only among those named before ``before``."""
    if not exists(spark, root):
        return None
    names = sorted(p.rsplit("/", 1)[-1] for p in _complete_parts(spark, root))
    if before is not None:
        names = [n for n in names if n < before]
    return f"{root.rstrip('/')}/{names[-1]}" if names else None
