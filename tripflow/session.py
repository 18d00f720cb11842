"""Session settings and storage locations shared by every job.

Jobs never choose a machine-local folder on their own: intermediate tables,
stream checkpoints and job outputs live under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder so
reruns and concurrent jobs never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trip times are wall-clock values without a zone.  Converting them to
    Spark ``timestamp`` values under UTC keeps the printed time equal to the
    recorded one, whatever zone the cluster machines run in.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when a cluster session names none: a job must not fall back to a
    folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every executor runs on this machine, so a local
        # folder is shared by all of them.
        root = tempfile.mkdtemp(prefix="tripflow-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs store intermediate tables "
            "and stream checkpoints under that shared folder"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def file_paths(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the files directly in ``folder``, in any storage that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    return sorted(f.getPath().toString() for f in found if f.isFile())
