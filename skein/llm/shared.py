"""What the corpus operators share: written intermediate tables, samples of labelled rows, components of a graph."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.joins import lookup_join
from skein.session import run_dir


# Rows that tasks exchange with Python at a time. Texts are long, so Spark's usual 10,000 take a lot of memory.
BATCH_ROWS = 500


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """While jobs run in this block, Python gets few rows at a time. Results are the same."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


class Workspace:
    """Intermediate tables of one run, written to the shared folder so that a lost executor loses nothing."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)
        self.tables = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back: its lineage ends here and its size is known to the planner."""
        self.tables += 1
        path = f"{self.root}/{self.tables}"
        with small_batches(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def id_hash(column: str) -> Column:
    """Unsigned CRC-32 of an id written as text; splits and samples of labelled rows are taken by it."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def labelled_sample(rows: DataFrame, id_column: str, max_rows: int, label_column: str | None = None) -> DataFrame:
    """About ``max_rows`` of the rows at most, chosen by a hash of their id; all of them when there are fewer.

    With a ``label_column``, that holds for the rows of each label. Models are fitted on such a sample,
    so what a training task holds does not grow with the corpus.
    """
    share = F.xxhash64(F.lit("sample"), F.col(id_column)).bitwiseAND(F.lit((1 << 40) - 1))
    if label_column:
        totals = rows.groupBy(label_column).agg(F.count(F.lit(1)).alias("label_rows"))
        wanted = (F.lit(max_rows) / F.col("label_rows") * (1 << 40)).cast("long")
        return lookup_join(rows, totals, label_column).where(share < wanted).drop("label_rows")
    total = rows.count()
    if total <= max_rows:
        return rows
    return rows.where(share < int(max_rows / total * (1 << 40)))


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Smallest node reachable from every node of an undirected graph.

    ``edges`` has the columns ``a`` and ``b`` (long). Returns ``node`` and ``component``, one row
    for each node with an edge to another node. Alternates large-star and small-star steps until
    nothing changes, so long chains take a logarithmic number of rounds and no neighbourhood is
    ever gathered in one place.
    """
    links = workspace.save(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    )
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        roots = workspace.save(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        # every node's larger neighbours move to its smallest neighbour
        large = workspace.save(
            both.where("v > u").join(roots, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        # then every node and its smaller neighbours meet at the smallest of them
        roots = workspace.save(large.groupBy("u").agg(F.min("v").alias("m")))
        links = workspace.save(
            large.join(roots, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(roots.select("u", F.col("m").alias("v")))
            .where("u > v")
            .distinct()
        )
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    mixed = F.xxhash64("u", "v")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(mixed.bitwiseAND(F.lit((1 << 31) - 1)))).first())
