"""Small filesystem operations through Hadoop's FileSystem API (local, HDFS, object stores).

They touch metadata only; data is always written by Spark executors.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_dir: bool
    size: int
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Direct children of a directory; an absent directory has none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        q = st.getPath()
        out.append(Entry(q.toString(), q.getName(), bool(st.isDirectory()), int(st.getLen()),
                         int(st.getModificationTime())))
    return out


def list_files_recursive(spark: SparkSession, path: str) -> list[Entry]:
    """Every file below a directory."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        q = st.getPath()
        out.append(Entry(q.toString(), q.getName(), False, int(st.getLen()), int(st.getModificationTime())))
    return out


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file holding ``text``, failing if it exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def commit_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears with its whole text or not at all, failing if it exists."""
    fs, p = _fs(spark, path)
    draft = f"{path}.{uuid.uuid4().hex[:12]}.tmp"
    write_text(spark, draft, text)
    if fs.exists(p) or not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(draft), p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small file as text."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """First line of a text file."""
    fs, p = _fs(spark, path)
    io = spark.sparkContext._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Remove a directory tree.  Callers pass only directories written earlier in the same process."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme and authority added)."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    A cluster must name a shared, fault-tolerant folder there.  Only a local
    session without one gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for catalog work files")
        import tempfile

        root = tempfile.mkdtemp(prefix="snapcat-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique directory path under the scratch root (not yet created)."""
    return f"{scratch_root(spark)}/snapcat/{label}-{uuid.uuid4().hex[:12]}"
