"""Each operator applied to its whole table, with the settings used in production.

Functions take a session and the folder of the tables. Spans and lists are given as digests or
text, so that results of any size can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import decontamination, language, lexical_search, main_text, near_duplicates, neighbours, packing, personal_data, phrases
from skein.llm import quality, secret_scan, top_k, toxicity
from skein.llm.shared import id_hash
from skein.session import table


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others."""
    vectors = top_k.quantised(table(spark, root, "embeddings"))
    return top_k.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = packing.pack_documents(table(spark, root, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = decontamination.benchmark_overlap(table(spark, root, "documents"), table(spark, root, "benchmark"))
    listed = F.concat_ws(",", F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"), "contaminated"
    )


def _joined(spans: Column | str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document."""
    basic = ("assign", "access", "hex")
    return secret_scan.find_secrets(table(spark, root, "documents")).select(
        "doc_id",
        *map(_count, basic),
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        _joined("spans").alias("spans"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document; a fifth of them is held out from learning."""
    docs = table(spark, root, "documents")
    labels = table(spark, root, "labels").where(id_hash("doc_id") % 5 != 0).select("doc_id", F.col("toxic").alias("label"))
    labelled = docs.select("doc_id", "text").join(labels, "doc_id").withColumnRenamed("doc_id", "id")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled))
    return scored.select(
        "doc_id", (id_hash("doc_id") % 5 == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from learning."""
    docs = table(spark, root, "documents")
    labelled = docs.where(id_hash("doc_id") % 4 != 2).select(F.col("doc_id").alias("id"), "text", "lang")
    found = language.predict_language(docs, language.fit_language(labelled))
    return found.select("doc_id", (id_hash("doc_id") % 4 == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.extract_main_text(table(spark, root, "pages").select("page_id", "url", "html"), text_column="text")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def graded_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents with a grade: 0 for poor text, 1 for sound but toxic text, 2 for sound text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    labels = table(spark, root, "labels").select("doc_id", grade.alias("grade"))
    return table(spark, root, "documents").select("doc_id", "text").join(labels, "doc_id").withColumnRenamed("doc_id", "id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The expected grade of each document, its chances of each grade or better, and whether it is sound."""
    graded = quality.grade_quality(table(spark, root, "documents"), quality.fit_quality(graded_labels(spark, root)))
    return graded.withColumn("kept", sound_text())


def sound_text() -> Column:
    """Whether a graded document is likelier sound than poor; with nothing learned all are."""
    return F.coalesce(F.get("at_least", F.lit(0)) >= 0.5, F.lit(True))


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.find_personal_data(table(spark, root, "documents")).select(
        "doc_id",
        *map(_count, personal_data.SOUND),
        F.sha2(_joined(F.filter("spans", lambda s: s["sound"])), 256).alias("base_sha256"),
        _joined("spans").alias("spans"),
    )


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of each language in the documents."""
    return phrases.collocations(table(spark, root, "documents"))


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return lexical_search.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def neighbouring_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings found for every hundredth one among all others."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))
