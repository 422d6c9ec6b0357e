"""Session helpers: a tuned local session for scripts and tests, and the shared work folder.

Jobs that write intermediate or output tables (quarantine tables, the training
file, streaming sinks, model exports) put them under the session's checkpoint
folder, which on a cluster is a shared file system path named by
``spark.checkpoint.dir``. Only a local session may do without: it gets a scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Only takes effect when this call starts the JVM (scripts, tests, the CLI).
    "spark.driver.memory": "4g",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "blotter",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create a session with adaptive execution on and the UI off.

    A session that is already there is returned with its settings as they are. Shuffle
    partitions stay at Spark's default unless given.
    """
    if running := SparkSession.getActiveSession():
        if checkpoint_dir and not checkpoint_root(running, required=False):
            running.sparkContext.setCheckpointDir(checkpoint_dir)
        return running
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` first, then from the SparkContext (set with
    ``setCheckpointDir``). Raises when neither is set and ``required`` is true.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared file system to name; its own
        # scratch folder is as shared as it gets.
        root = tempfile.mkdtemp(prefix="blotter-checkpoints-")
    if not root and required:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) before running "
            "jobs that write intermediate tables"
        )
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize ``df`` reliably into the checkpoint folder, cutting its lineage.

    Used before iterative training so a lost executor re-reads the checkpoint
    instead of recomputing the whole input plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """``df`` written as a table under the session's shared checkpoint folder and read again."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
