"""Session settings and shared work folders.

Every job pins the session time zone to UTC: stored times are UTC instants,
and local wall-clock times are derived from them explicitly with a named zone.
Jobs that write (sinks, streaming checkpoints, backups) place their output
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so instants convert the same everywhere."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store).
    Only a local-mode session without the setting gets a fresh temporary
    folder, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for jobs that write")
    root = tempfile.mkdtemp(prefix="wattgrid-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared root."""
    path = f"{shared_root(spark)}/wattgrid/{job}-{uuid.uuid4().hex[:12]}"
    files, folder = _located(path)
    files.mkdirs(folder)
    return path


def _located(path: str):
    """The Hadoop file system that Spark uses for ``path``, and the path in it."""
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def qualified(path: str) -> str:
    """``path`` with the scheme of the file system that Spark uses for it, as pyarrow
    spells it."""
    files, place = _located(path)
    scheme, _, rest = files.makeQualified(place).toString().partition(":")
    rest = rest if rest.startswith("//") else f"//{rest}"
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def path_exists(path: str) -> bool:
    files, place = _located(path)
    return files.exists(place)


def is_folder(path: str) -> bool:
    files, place = _located(path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def has_files(path: str) -> bool:
    """Whether a dataset folder holds anything but markers and hidden files."""
    if not is_folder(path):
        return False
    files, place = _located(path)
    return any(not s.getPath().getName().startswith(("_", ".")) for s in files.listStatus(place))


def child_names(path: str) -> list[str]:
    files, place = _located(path)
    return [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []


def rename(source: str, target: str) -> None:
    """Move a folder to a path that does not exist yet, creating its parent."""
    files, place = _located(target)
    files.mkdirs(place.getParent())
    if not files.rename(_located(source)[1], place):
        raise OSError(f"could not move {source} to {target}")
