"""Where jobs keep the tables, checkpoints and stream state they write.

Jobs write under the folder the session names in ``spark.checkpoint.dir``
(or the checkpoint folder set on its SparkContext), which on a cluster is
shared storage every executor can reach.  Each job gets its own folder per input, named by a digest of the input's location, so runs over different
inputs never share state and a rerun over the same input resumes from its
checkpoint instead of starting again.  The folders sit under a layout
version, so checkpoints of an older plan are never resumed by a newer one.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession

#: Version of the jobs' state and table layout.  A stream cannot resume from
#: a checkpoint written by a different plan, so a change to a job's plan
#: raises this and the job starts a fresh folder.
LAYOUT_VERSION = 7


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under.

    On a cluster the session has to name one.  A local session is one process,
    so it gets a new temporary folder if it names none.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of job ``job`` over input ``source``."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/eventlens/v{LAYOUT_VERSION}/{job}/{digest}"
