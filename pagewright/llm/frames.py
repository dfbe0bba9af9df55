"""What the corpus operators share: reading tables, free column names, staged results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.session import checkpoint_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


#: Rows in one Arrow batch at most. Texts are long, and a task holds a batch several times over.
BATCH_ROWS = 1000


#: Results that one generation of a cache holds.
CACHED = 400_000


def small_batches(spark: SparkSession) -> None:
    """Sets the session's Arrow batches to BATCH_ROWS, unless they are smaller."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{base}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """df written to a new folder below the session's shared checkpoint folder, and read from there.

    Cuts the lineage, so a lost executor costs a reread; and gives later plans a known size,
    by which Spark decides whether a side may be broadcast.
    """
    return _written(df, _new_folder(df.sparkSession, name))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a staged() for intermediate tables, whose folders go when the block ends without an error.

    What outlives the block must be staged by staged() itself, inside the block.
    """
    made: list[str] = []

    def write(df: DataFrame, name: str) -> DataFrame:
        made.append(_new_folder(spark, name))
        return _written(df, made[-1])

    yield write
    for folder in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    small_batches(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """name, or name with underscores before it, that no column of df has in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def bound(value: Column, use) -> Column:
    """use(value) with value computed once a row, however often a lambda inside use reads it."""
    return F.transform(F.array(value), use)[0]


class Found(dict):
    """Keeps what `find` gives for each key that was asked for."""

    def __init__(self, find: Callable, older: dict | None = None) -> None:
        super().__init__()
        self._find, self._older = find, older or {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._find(key)
        self[key] = value
        return value

    def renewed(self, size: int = CACHED) -> Found:
        """Itself, or once it has more than size keys an empty one that takes over those asked for again."""
        return self if len(self) <= size else Found(self._find, dict(self))
