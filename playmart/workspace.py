"""Where jobs put the tables they write.

Jobs that load tables (the star loads, lookup tables, staging areas, streams)
need durable shared storage that every executor can reach.  They use the
folder the cluster names in ``spark.checkpoint.dir``, the same place Spark
keeps checkpoints, and create a new sub-folder per run so that two runs never
write into each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (a single machine, as in
    tests), a new private folder is created and set; on a cluster an unset
    folder is an error, because a machine-local folder is not shared.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for job output "
                "and checkpoints in the session configuration"
            )
        root = tempfile.mkdtemp(prefix="playmart-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the configured folder as well."""
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` or the checkpoint root."""
    root = (base or checkpoint_root(spark)).rstrip("/")
    return f"{root}/playmart/{job}/{uuid.uuid4().hex}"
