"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has left, with their columns, and the folder
of the tables. Its result is written and read again, so a stage never repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import decontamination, near_duplicates, packing, quality, queries, secret_scan
from skein.llm.shared import Workspace
from skein.operators.joins import fits_broadcast
from skein.session import table


# Documents count as near duplicates from this similarity on.
NEAR_DUPLICATE_PERCENT = 80


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id isn't among the rejected ones, which are written first, so that nothing stays in memory."""
    ids = Workspace(docs.sparkSession, "rejected").save(rejected.select("doc_id").distinct())
    return docs.join(F.broadcast(ids) if fits_broadcast(ids) else ids, "doc_id", "left_anti")


def drop_poor_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier finds poor rather than sound."""
    graded = quality.grade_quality(docs, quality.fit_quality(queries.graded_labels(spark, root)))
    return _without(docs, graded.where(~queries.sound_text()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of those given several times."""
    groups = near_duplicates.near_duplicate_groups(docs, min_similarity_percent=NEAR_DUPLICATE_PERCENT)
    different = _without(docs, groups.where("not kept"))
    repeated = Workspace(spark, "repeated").save(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"))
    if repeated.isEmpty():
        return different
    return _without(different, repeated).unionByName(different.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    found = decontamination.benchmark_overlap(docs, table(spark, root, "benchmark"))
    return _without(docs, found.where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", drop_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    workspace = Workspace(spark, "corpus_pipeline")
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = workspace.save(stage(spark, docs, root))
    return docs
