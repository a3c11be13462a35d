"""Working folders for jobs that write intermediate or rewritten tables.

Jobs that rewrite data (layouts, loads, streaming state) write under the
shared folder the cluster names in ``spark.checkpoint.dir``, never under a
machine-local temporary folder: on a cluster every executor must see it and
it must survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when the session does not name one; set ``spark.checkpoint.dir``
    when building the session.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; give the session a shared folder for checkpoints and working tables"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's RDD checkpoint folder at the shared folder.

    ``DataFrame.checkpoint()`` writes there. The folder comes from the
    session configuration; this only hands it to the SparkContext when the
    context has none yet.
    """
    path = shared_dir(spark)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) take the
        # folder from spark.checkpoint.dir on the server side.
        return path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/orderpulse/{purpose}-{uuid.uuid4().hex[:12]}"
