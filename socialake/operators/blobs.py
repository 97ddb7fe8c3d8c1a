"""A file store kept as a table: one row per object name with its latest bytes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialake.operators.quality import keep_latest


def ingest_blobs(uploads: DataFrame) -> DataFrame:
    """Latest successful upload per exact name (ties: larger content in byte order), with its size.

    A null content is a failed upload; an empty content is a valid empty file.
    """
    ok = uploads.where(F.col("content").isNotNull()).select("name", "content", "modified_at")
    latest = keep_latest(ok, ["name"], [F.col("modified_at"), F.col("content")])
    return latest.select("name", "content", "modified_at", F.octet_length("content").cast("bigint").alias("size"))


# Characters of a spelled name per folder level; file systems allow some 255.
_LEVEL = 200


def file_path(name) -> Column:
    """A path that spells any object name in letters, digits and ``_ - ~``, so that it comes back exactly.

    Other bytes are written as ``~`` and two hexadecimal digits. A long name goes over several folder
    levels; each level starts with an ``f``, so none is empty or hidden.
    """
    spelled = F.url_encode(name)
    for plain, code in (("+", "~20"), (".", "~2E"), ("*", "~2A"), ("%", "~")):
        spelled = F.replace(spelled, F.lit(plain), F.lit(code))
    return F.concat(F.lit("f"), F.regexp_replace(spelled, f"(.{{{_LEVEL}}})(?=.)", "$1/f"))


def object_name(path) -> Column:
    """The object name that :func:`file_path` spelled; ``path`` is relative to the upload folder."""
    return F.url_decode(F.replace(F.regexp_replace(path, "(^|/)f", ""), F.lit("~"), F.lit("%")))


def write_files(objects: DataFrame, folder: str) -> int:
    """Write every (name, content) row as a real file under ``folder``; returns how many.

    ``folder`` is a URI or path that pyarrow's file systems reach from every executor. A task that runs
    again writes the same files again. Rows with a null name or content are left out.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = FileSystem.from_uri(folder)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                system.create_dir(f"{base}/{path}".rsplit("/", 1)[0], recursive=True)
                with system.open_output_stream(f"{base}/{path}") as out:
                    out.write(content)
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    files = objects.where("name IS NOT NULL AND content IS NOT NULL").select(file_path("name").alias("path"), "content")
    return files.mapInArrow(write, "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files without any byte under ``folder``, which Spark's own reader passes over."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = FileSystem.from_uri(folder)
        for _ in batches:
            empty = [f for f in system.get_file_info(FileSelector(base, recursive=True)) if f.type == FileType.File and f.size == 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.path[len(base.rstrip("/")) + 1 :] for f in empty], pa.string()), pa.array([f.mtime for f in empty], pa.timestamp("us", "UTC"))],
                names=["inside", "modified_at"],
            )

    return spark.range(0, 1, 1, 1).mapInArrow(find, "inside string, modified_at timestamp")


def read_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads from a folder of real files, named by :func:`file_path`: name, content, modified_at and size."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    # Whatever the store puts in front, the path within the folder starts behind the folder's own name.
    inside = F.substring_index(F.col("path"), "/" + folder.rstrip("/").rsplit("/", 1)[-1] + "/", -1)
    full = files.where("length > 0").select(inside.alias("inside"), "content", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size"))
    empty = _empty_files(spark, folder).select("inside", F.lit(b"").alias("content"), "modified_at", F.lit(0).cast("long").alias("size"))
    return full.unionByName(empty).select(object_name("inside").alias("name"), "content", "modified_at", "size")


def ingest_folder(spark: SparkSession, folder: str, store: str, delivery: int) -> None:
    """Add a folder of files to the file store as delivery number ``delivery``; ingesting it again replaces it.

    Each delivery is a partition of the store, so a file's bytes are written once and earlier
    deliveries are not rewritten.
    """
    files = read_uploaded_files(spark, folder)
    files.sortWithinPartitions("name").write.mode("overwrite").parquet(f"{store.rstrip('/')}/delivery={delivery}")


def stored_files(spark: SparkSession, store: str) -> DataFrame:
    """The store keyed by name: the file of the latest delivery that holds the name.

    Only names are compared; the bytes of the files that stay are read where they lie.
    """
    files = spark.read.parquet(store)
    latest = files.groupBy("name").agg(F.max("delivery").alias("latest"), F.count(F.lit(1)).alias("versions"))
    replaced = latest.where("versions > 1").select(F.col("name").alias("_name"), "latest")
    kept = files.join(replaced, (F.col("name") == F.col("_name")) & (F.col("delivery") < F.col("latest")), "left_anti")
    return kept.select("name", "content", "size", "delivery")


def get_blobs(store: DataFrame, names: DataFrame) -> DataFrame:
    """Stored files whose name is requested; unknown names give no row."""
    wanted = names.select("name").where(F.col("name").isNotNull()).distinct()
    return store.join(wanted, "name", "left_semi").select("name", "content", "modified_at")
