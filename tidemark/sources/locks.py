"""A run lock on the shared file system, so only one refresh runs at a time.

The lock is a marker file created with overwrite disabled, which the Hadoop
file system makes atomic on HDFS and local disks. The run that holds it renews its
time; a marker that nobody renews belongs to a run that died, and the next run takes
the lock with a marker of a higher number. Object stores without atomic
create-if-absent need the scheduler to serialise runs instead.
"""

from __future__ import annotations

import threading
import time
from contextlib import contextmanager

from pyspark.sql import SparkSession

LEASE_SECONDS = 300.0


class AlreadyRunning(RuntimeError):
    """Raised when another run holds the lock."""


def _fs_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _markers(spark: SparkSession, location: str) -> dict[int, float]:
    """Number and age in seconds of every marker at ``location``."""
    fs, pattern = _fs_path(spark, location + ".*")
    found = fs.globStatus(pattern) or []
    numbered = [(f.getPath().getName().rsplit(".", 1)[1], f) for f in found]
    return {int(n): time.time() - f.getModificationTime() / 1000 for n, f in numbered if n.isdigit()}


@contextmanager
def run_lock(spark: SparkSession, location: str, lease: float = LEASE_SECONDS):
    """Holds the lock at ``location`` for the duration of the block; removes
    only the marker this run created."""
    held = _markers(spark, location)
    if any(age < lease for age in held.values()):
        raise AlreadyRunning(f"another run holds {location}")
    fs, path = _fs_path(spark, f"{location}.{max(held, default=0) + 1}")
    try:
        fs.create(path, False).close()
    except Exception as err:
        if "FileAlreadyExists" in type(err).__name__ or "already exists" in str(err):
            raise AlreadyRunning(f"another run holds {location}") from err
        raise
    done = threading.Event()

    def renew() -> None:
        while not done.wait(lease / 4):
            fs.setTimes(path, int(time.time() * 1000), -1)

    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield
    finally:
        done.set()
        renewal.join()
        fs.delete(path, False)
