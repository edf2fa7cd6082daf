"""Session helpers: a local session for tests and tools, and the shared
work folder taken from ``spark.checkpoint.dir``."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app_name: str = "genrecast") -> SparkSession:
    """A local session sized for tests and single-machine runs.

    The Spark UI stays off. A checkpoint folder is set only when the
    environment has none configured.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("GENRECAST_DRIVER_MEMORY", "8g"))
    )
    if str(cores).isdigit():
        builder = builder.config("spark.genrecast.input.partitions", str(cores))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_root(spark, required=False) is None and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="genrecast-ckpt-"))
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's workers, for clusters on which it is
    not installed. Call it once, before the first job."""
    folder = Path(__file__).resolve().parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='genrecast-')}/genrecast", "zip", folder.parent, folder.name)
    spark.sparkContext.addPyFile(archive)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by the session for checkpoints and work tables.

    Reads the context's checkpoint folder, then ``spark.checkpoint.dir``.
    Raises when neither is set and ``required`` is true: on a cluster a
    machine-local folder would lose data when an executor goes away.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if path is None and required:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared, reliable location"
        )
    return path


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's outputs under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/genrecast/{purpose}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object and the file system that it lies in."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder of that name."""
    hadoop, files = _file_system(spark, path)
    return files.exists(hadoop)


def new_version(path: str) -> str:
    """The name of a new sub-folder of ``path``; later ones sort higher."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


# Outputs that this process has published, by path.
_published: dict[str, list[str]] = {}


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Replace what ``path`` holds by the output of ``write``; return its folder.

    ``write`` gets the name of a new version folder under ``path``, which counts
    once it is marked complete. After that, the versions that this process has
    published there before are removed. So a stop at any moment leaves one complete
    version for :func:`newest_version`. What other processes wrote is never deleted.
    Versions are named like partitions, so plain Spark readers see their rows too.
    """
    version = new_version(path)
    write(version)
    mark, files = _file_system(spark, f"{version}/_SUCCESS")
    files.create(mark, True).close()
    earlier = _published.setdefault(path.rstrip("/"), [])
    for folder in earlier:
        old, files = _file_system(spark, folder)
        files.delete(old, True)
    earlier[:] = [version]
    return version


def newest_version(spark: SparkSession, path: str) -> str:
    """The newest complete output under ``path``, see :func:`replace_output`."""
    done, files = _file_system(spark, f"{path.rstrip('/')}/version=*/_SUCCESS")
    found = files.globStatus(done)
    if not found:
        raise ValueError(f"{path}: no complete output")
    return max((status.getPath().getParent() for status in found), key=lambda folder: folder.getName()).toString()
