"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import apply_conf

# Tables the jobs read.  Each lives in ``<folder>/<name>.parquet``.
TABLES = (
    "company_lists",
    "profiles",
    "trigger_messages",
    "search_hits",
    "web_pages",
    "model_replies",
    "news_items",
    "task_log",
    "place_words",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Inputs larger than this are spread over all cores when they arrive in
# fewer partitions than the cluster can run at once.
SPREAD_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; columns not used downstream are pruned by Catalyst.

    A large table stored as a few big files can arrive in fewer partitions
    than there are cores, which would run its per-row work (regular
    expressions, HTML parsing) in a handful of tasks.  Such an input is
    spread round-robin over the default parallelism.  On a cluster reading
    many files the input already has more partitions and is left as it is.
    """
    apply_conf(spark)
    path = table_path(folder, name)
    df = spark.read.parquet(path)
    try:
        cores = spark.sparkContext.defaultParallelism
        few = df.rdd.getNumPartitions() < cores and _size(spark, path) > SPREAD_BYTES
    except Exception:
        # Sessions without direct access to partitions read the table as is.
        return df
    return df.repartition(cores) if few else df


def _size(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def read_schema(spark: SparkSession, folder: str, name: str):
    return spark.read.parquet(table_path(folder, name)).schema


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet at ``path`` as a stream.

    A folder is watched as a whole; a single file is read by watching its
    folder with a file-name filter, so one table file among others can be a
    stream source too.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
