"""Where jobs keep the tables, models and stream progress they write.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder,
which is then also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


# Marks a folder as complete, and as one whose content jobs may replace.
SUCCESS = "_SUCCESS"
OWNED = "_written_by_jobs"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="demandcast-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, at = _at(spark, path)
    return fs.exists(at)


def visible_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders at ``path`` that Spark's readers see; none if there is no such folder."""
    fs, at = _at(spark, path)
    found = [status.getPath().getName() for status in fs.listStatus(at)] if fs.exists(at) else []
    return [n for n in found if n[0] not in "_."]


def staging_dir(folder: str) -> str:
    """A new folder inside ``folder`` for output that is not complete yet; readers of ``folder`` do not see it."""
    return f"{folder.rstrip('/')}/_run-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staged: str, folder: str) -> None:
    """Make the content of ``staged``, if any, the whole content of ``folder``, in place of an earlier run's.

    Nothing is deleted.  Spark reads no names that begin with an underscore,
    so the earlier content moves to ``_replaced`` inside the folder, from where
    its owner may remove it.  The mark of success goes first and comes last: a
    folder without it was left by a run that stopped, and the next run mends
    it.  A folder that holds anything but the output of such runs is refused.
    One run at a time may write to a folder.
    """
    fs, target = _at(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(name: str, source, into) -> None:
        if not fs.rename(path(source, name), path(into, name)):
            raise OSError(f"could not move {name} from {source} to {into}")

    owned, done, earlier = path(target, OWNED), path(target, SUCCESS), visible_names(spark, folder)
    if earlier and not fs.exists(owned):
        raise FileExistsError(f"{folder} holds files that no job has written there; name a new or empty folder")
    fs.mkdirs(target)
    fs.create(owned, True).close()
    replaced, source = path(target, f"_replaced/{time.time_ns()}"), path(staged)
    if earlier or fs.exists(done):
        fs.mkdirs(replaced)
    for name in [SUCCESS] * fs.exists(done) + earlier:
        move(name, target, replaced)
    for name in visible_names(spark, staged):
        move(name, source, target)
    fs.create(done, True).close()


def require_complete(spark: SparkSession, folder: str) -> str:
    """``folder``, unless no run has written it to its end."""
    if not exists(spark, f"{folder.rstrip('/')}/{SUCCESS}"):
        raise FileNotFoundError(f"no complete output in {folder}")
    return folder


def _at(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at
