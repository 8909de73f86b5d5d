"""Where jobs keep their durable intermediate state.

Streams, fitted models and manifests must live on storage every executor can reach, so that a lost
executor or a restarted job finds them again. The cluster names that place in ``spark.checkpoint.dir``;
jobs read it from the session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    ``SparkContext.setCheckpointDir`` wins over the ``spark.checkpoint.dir`` setting; a session with
    neither is refused, because any folder we picked ourselves might exist on one machine only.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    setting = spark.conf.get("spark.checkpoint.dir", None)
    if setting:
        return setting.rstrip("/")
    raise RuntimeError(
        "no shared checkpoint folder: set spark.checkpoint.dir or call "
        "SparkContext.setCheckpointDir before running stateful jobs"
    )


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's durable state under the shared checkpoint root.

    Passing the same ``run_id`` again resumes that run (stream checkpoints, model manifests);
    leaving it out starts a fresh run.
    """
    return f"{checkpoint_root(spark)}/sparkmine/{job}/{run_id or uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and the file system that holds it (local, HDFS, object store)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    hadoop_path, files = _file_system(spark, path)
    return files.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as Spark stores tables, and not a single file."""
    hadoop_path, files = _file_system(spark, path)
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """How many paths match ``pattern``, in which ``*`` stands for any name."""
    hadoop_path, files = _file_system(spark, pattern)
    return len(files.globStatus(hadoop_path) or [])


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a path matches ``pattern``."""
    return count_matches(spark, pattern) > 0
