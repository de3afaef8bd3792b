"""Session-level helpers: where jobs may write, how small tables are broadcast.

The library never configures the caller's session.  It reads the shared folder the
cluster names in ``spark.checkpoint.dir`` and writes job outputs, checkpoints and
stream progress below it.  Only a local-mode session without that setting gets a
fresh scratch folder, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``, or from the folder an earlier
    ``setCheckpointDir`` named.  When neither is set and the master is local, a new
    scratch folder is made and registered as the checkpoint folder; on a cluster the
    setting is required because a machine-local folder would not survive the loss of
    an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        # setCheckpointDir(path) checkpoints into path/<uuid>; job outputs go beside it.
        return os.path.dirname(existing.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running farpoint jobs")
    root = tempfile.mkdtemp(prefix="farpoint-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared checkpoint root."""
    if not spark.sparkContext.getCheckpointDir():
        root = checkpoint_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df``: later stages restart from it, not from the scan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Give a heavy job at least one input split per core, and none of more than ``SPLIT_ROWS`` rows on average.

    Inputs that already arrive in enough splits pass through unchanged; others are spread
    round-robin, so that fitting uses every core and a task's share doesn't grow with the
    table.  ``n_rows`` (or more) is their number if known, else they are counted.
    """
    if n_rows is None:
        n_rows = df.count()
    target = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // SPLIT_ROWS))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


class SmallTable:
    """A model table held on the driver; joins against it are broadcast."""

    def __init__(self, df: DataFrame, rows: list):
        self.df = df
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def collect_small(df: DataFrame) -> SmallTable:
    """A model table on the driver: one row per cluster, flag or category value.

    Its size follows from the model, which the driver holds anyway, and not from the
    number of data rows.  Never use it for rows of data.
    """
    rows = df.collect()
    return SmallTable(df.sparkSession.createDataFrame(rows, df.schema), rows)


def model_df(model) -> DataFrame:
    """The DataFrame behind a table, whether held on the driver or distributed."""
    return model.df if isinstance(model, SmallTable) else model


def join_model(big: DataFrame, model, on, how: str = "inner", columns=None) -> DataFrame:
    """Join ``big`` to a model table: broadcast if the driver holds it, else as Spark chooses."""
    right = model_df(model)
    if columns is not None:
        right = right.select(*columns)
    if isinstance(model, SmallTable):
        right = F.broadcast(right)
    return big.join(right, on, how)
