"""Session helpers: where written tables go, and how stage tables are cut from their lineage.

Written tables live under the shared folder that the cluster names in
``spark.checkpoint.dir``. The library never picks a machine-local folder on a
cluster; only a local-mode session without that setting gets a fresh
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_SUBDIR = "outletlens"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting a temporary one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="outletlens-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables of one run; never reused, so nothing is overwritten."""
    return f"{checkpoint_root(spark)}/{WORKSPACE_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"


def named_run_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for a named, resumable run."""
    return f"{checkpoint_root(spark)}/{WORKSPACE_SUBDIR}/runs/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and continue from there.

    Used where a derived table feeds several passes (sketches, brackets,
    joins), so the passes read the materialised rows instead of recomputing
    the whole lineage, and a lost executor does not force a recomputation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{WORKSPACE_SUBDIR}/cut/{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.parquet(path)
    # Nothing outside this application knows the folder, so it goes when the application ends.
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return table


def finished_attempt(spark: SparkSession, path: str) -> str | None:
    """The folder of a finished write below ``path`` (see ``write_attempt``), or None."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    found = [st.getPath().toString() for st in fs.listStatus(root)]
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return next((f for f in sorted(found) if fs.exists(marker(f"{f}/_SUCCESS"))), None)


def write_attempt(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` into a folder of its own below ``path``, and return the folder.

    A run that stops half-way leaves a folder without success marker, which readers pass over and the
    next run does not touch. Two applications that write the same table at once don't collide either.
    """
    folder = f"{path}/{uuid.uuid4().hex}"
    df.write.format(fmt).save(folder)
    return folder


_SHIPPED: set[str] = set()
_DIGEST: list[str] = []


def package_digest() -> str:
    """A digest of this package's source, so stage tables written by other code are never reused."""
    import hashlib

    import outletlens

    if not _DIGEST:
        root = os.path.dirname(os.path.abspath(outletlens.__file__))
        h = hashlib.sha256()
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    h.update(os.path.relpath(full, root).encode())
                    with open(full, "rb") as fh:
                        h.update(fh.read())
        _DIGEST.append(h.hexdigest()[:16])
    return _DIGEST[0]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor's Python workers, once per application.

    Vectorised kernels (``mapInPandas``) refer to functions of this package, so
    the workers need it. The package is zipped into the shared checkpoint
    folder and added with ``addPyFile``, the same as ``--py-files``.
    """
    import hashlib
    import io
    import zipfile

    import outletlens

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(outletlens.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    data = buf.getvalue()
    digest = hashlib.sha256(data).hexdigest()[:16]
    target = f"{checkpoint_root(spark)}/{WORKSPACE_SUBDIR}/pyfiles/outletlens-{digest}.zip"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        # Written under another name first, so that a stop in between leaves no broken package behind.
        part = jvm.org.apache.hadoop.fs.Path(f"{target}.{uuid.uuid4().hex}")
        out = fs.create(part, False)
        out.write(bytearray(data))
        out.close()
        if not fs.rename(part, path):  # another application was faster
            fs.delete(part, False)
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
