"""Where jobs keep their stored tables, and how they replace them safely.

Stored tables live under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system such as HDFS or an object
store), never on a machine-local disk.  A table is written as a new version
folder and read back from the newest complete version, so re-running a step
replaces its result without deleting anything a caller pointed us at, and a
write cut off half-way is never read.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_NAME = "rulemine"
_VERSION_PREFIX = "v="


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.  On
    a local master with neither set, a fresh private folder is created and
    registered; on a cluster the setting is required.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running rulemine jobs")
    folder = tempfile.mkdtemp(prefix="rulemine-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


#: Version of what jobs store.  Raise it when a stored table's columns or meaning change;
#: any other change of the code goes on with the state it finds.
STATE_VERSION = 2


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths``: names, sizes and modification times.

    Only the file listing is read, never the data, so a changed or added
    input file changes the digest at the cost of one metadata listing.
    """
    digest = hashlib.sha1()
    for path in paths:
        fs, hpath = _fs(spark, path)
        digest.update(path.encode("utf-8"))
        if not fs.exists(hpath):
            digest.update(b"\0missing")
            continue
        entries = []
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}\t{status.getLen()}\t{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8"))
    return digest.hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, data_dir: str, tables: tuple[str, ...] = ()) -> str:
    """Stable folder for one job over one input folder, under the shared root.

    The input folder's name and the version of the stored state are hashed in,
    so re-running a job on the same input finds its earlier state, while a
    different input or an older form of the tables never mixes with it.
    A snapshot job names the ``tables`` it reads, whose file listings are
    hashed in too: new or rewritten input files then start a fresh run
    instead of resuming stages computed from the old files.  Incremental
    jobs name none, since absorbing new files into their store is their
    purpose.
    """
    listing = input_fingerprint(spark, [f"{data_dir.rstrip('/')}/{name}.parquet" for name in tables]) if tables else ""
    key = f"{data_dir.rstrip('/')}\n{STATE_VERSION}\n{listing}"
    tag = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/{WORKSPACE_NAME}/{job}/{tag}"


def files_folder(spark: SparkSession, job: str, paths: list[str]) -> str:
    """Stable folder for one job over the given files, until one of them changes."""
    key = f"{STATE_VERSION}\n{input_fingerprint(spark, sorted(paths))}"
    return f"{shared_root(spark)}/{WORKSPACE_NAME}/{job}/{hashlib.sha1(key.encode('utf-8')).hexdigest()[:12]}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root, for one run's scratch output."""
    return f"{shared_root(spark)}/{WORKSPACE_NAME}/{job}/run-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder ([] when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A folder written by a finished Spark job carries a _SUCCESS marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_text_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (created, never overwritten)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete version of a stored table, or None."""
    versions = [name for name in list_children(spark, table) if name.startswith(_VERSION_PREFIX)]
    for name in sorted(versions, reverse=True):
        folder = f"{table}/{name}"
        if is_complete(spark, folder):
            return folder
    return None


def write_version(
    df: DataFrame, table: str, partition_by: list[str] | None = None, text: bool = False
) -> str:
    """Write ``df`` as the new current version of a stored table; returns its folder.

    Parquet by default; ``text`` writes a one-column DataFrame as text lines.
    """
    name = f"{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    folder = f"{table}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if text:
        writer.text(folder)
    else:
        writer.parquet(folder)
    return folder


def read_version(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete version of a stored table, with its stored schema.

    A table stored in partition folders has no file when it is empty, so its readers name
    the ``schema``, which also sets the type of the partition columns.
    """
    folder = latest_version(spark, table)
    if folder is None:
        return None
    return spark.read.parquet(folder) if schema is None else spark.read.schema(schema).parquet(folder)


_BATCH_PREFIX = "batch="


def batch_folder(table: str, batch: str | int) -> str:
    return f"{table}/{_BATCH_PREFIX}{batch}"


def write_batch(df: DataFrame, table: str, batch: str | int) -> bool:
    """Append ``df`` to an append-only table as batch ``batch``, once.

    A batch that already completed is left alone, so replaying it (after a
    restart, or a stream re-running its last micro-batch) adds nothing.  An
    attempt cut off before its commit marker is ignored by readers and the
    batch is written again under a fresh attempt folder.  Returns whether
    anything was written.
    """
    spark = df.sparkSession
    folder = batch_folder(table, batch)
    if _complete_attempt(spark, folder) is not None:
        return False
    attempt = f"{folder}/attempt={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(attempt)
    return True


def _complete_attempt(spark: SparkSession, folder: str) -> str | None:
    for name in list_children(spark, folder):
        if name.startswith("attempt=") and is_complete(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    return None


def batch_paths(spark: SparkSession, table: str) -> list[str]:
    """One completed attempt folder per committed batch of an append-only table."""
    out = []
    for name in list_children(spark, table):
        if name.startswith(_BATCH_PREFIX):
            done = _complete_attempt(spark, f"{table}/{name}")
            if done is not None:
                out.append(done)
    return out


def read_batches(spark: SparkSession, table: str, schema) -> DataFrame:
    """All committed batches of an append-only table (empty with ``schema`` if none)."""
    paths = batch_paths(spark, table)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
