"""Session helpers: table loading and lineage cutting.

Every job in this package takes a ``SparkSession`` and a folder of Parquet
tables; nothing here names a particular data location.
"""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``; project ``columns`` so only they are scanned."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a fresh scratch folder;
    a cluster session without a shared folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used where a frame is read several times and must be identical each time
    (row positions from a sort, fitted fold assignments), or where a long
    lineage should not be recomputed after an executor loss. The shuffle files
    written on the way are removed once the frame is materialised.
    """
    checkpoint_dir(df.sparkSession)
    return _without_shuffle_files(df).checkpoint(eager=True)


_SETTING = threading.Lock()


def _without_shuffle_files(df: DataFrame) -> DataFrame:
    """``df`` as a frame that removes its shuffle files at the end of an action, for frames that are evaluated once.

    Spark reads the setting when a frame is made, so other frames of the session keep theirs.
    """
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with _SETTING:
        before = conf.get(cleanup, None)
        conf.set(cleanup, "true")
        try:
            return df.select("*")
        finally:
            if before is None:
                conf.unset(cleanup)
            else:
                conf.set(cleanup, before)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for job outputs."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        import uuid

        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas UDFs).

    Zips the installed package once per application and adds it with
    ``addPyFile``, so executors on other machines can unpickle UDFs that
    refer to package functions.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="quarry-pkg-")
    archive = os.path.join(out_dir, "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join("quarry", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def stream_reader(spark: SparkSession, path: str, schema):
    """A Parquet stream reader for ``path``: a folder of files, or one file (watched by name in its folder).

    Whether ``path`` is a single file is read from the files Spark lists for
    it, so the test works on any file system Spark can read.
    """
    reader = spark.readStream.schema(schema)
    base = path.rstrip("/")
    name = base.rsplit("/", 1)[-1]
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        return reader.option("pathGlobFilter", name).parquet(base.rsplit("/", 1)[0] or "/")
    return reader.parquet(path)


def write_report(spark: SparkSession, path: str, doc: dict) -> None:
    """Write a small JSON document (a job report) as one text file in the folder ``path``.

    Written through Spark rather than the local file system, so ``path`` may
    be on the cluster's shared storage.
    """
    import json

    spark.createDataFrame([(json.dumps(doc, ensure_ascii=False),)], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def read_report(spark: SparkSession, path: str) -> dict:
    """The JSON document written by :func:`write_report`."""
    import json

    return json.loads(spark.read.text(path).first()["value"])
