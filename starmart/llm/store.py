"""Tables and files that a job keeps in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import work_dir

LOWER = "abcdefghijklmnopqrstuvwxyz"


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps read the files, so a lost executor repeats none of the work
    that made them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared storage for one run's own files; tasks open it with :func:`open_folder`."""
    uri = work_dir(spark, name)
    folder, path = open_folder(uri)
    folder.create_dir(path, recursive=True)
    return uri


def open_folder(uri: str):
    """The file system that holds a folder, and the folder's path in it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)
