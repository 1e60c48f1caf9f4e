"""Shared working storage for jobs: written stages, checkpoints and model files.

Jobs write their intermediate and final tables under the folder the cluster names in
``spark.checkpoint.dir`` so that every executor can read them back and a lost executor never loses
a materialised stage. Only a local session without that setting gets a private folder, which is
then registered as its checkpoint directory.
"""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions that have none."""
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can read and write"
            )
        path = tempfile.mkdtemp(prefix="paneldrift-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder; whoever writes to it first creates it."""
    return f"{shared_dir(spark).rstrip('/')}/paneldrift/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop(spark: SparkSession, path: str) -> tuple:
    """The file system that ``path`` belongs to, the session's default one if it names none, and the full path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hpath)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers by adding it as a zipped py-file.

    Needed before any Python task (``mapInPandas``) runs code from the package; done once per
    application. The archive is built in memory and written to a fresh folder under the shared one.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(pkg.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, path.relative_to(pkg.parent).as_posix())
    archive = f"{run_dir(spark, 'pyfiles')}/paneldrift.zip"
    write_file(spark, archive, buf.getvalue())
    spark.sparkContext.addPyFile(_hadoop(spark, archive)[1].toString())
    _SHIPPED.add(app)


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file, replacing it if it exists, on whatever file system ``path`` names."""
    fs, full = _hadoop(spark, path)
    out = fs.create(full, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, full = _hadoop(spark, path)
    return bool(fs.exists(full))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    fs, full = _hadoop(spark, path)
    fs.delete(full, True)


def tables_version(spark: SparkSession, tables_dir: str) -> tuple:
    """Application, folder, and the name, size and time of every file in it: changes when a table does."""
    fs, root = _hadoop(spark, tables_dir)
    files = fs.listFiles(root, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return spark.sparkContext.applicationId, tables_dir, tuple(sorted(found))


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's broadcast-join size limit in bytes; a side is broadcast only below it."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        value = int(str(raw).lower().rstrip("b"))
    except ValueError:
        value = 10 * 1024 * 1024
    return value
