"""Words that customers suddenly use more than in the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.text import utc_date
from skein.operators.joins import lookup_join
from skein.session import table
from skein.sources.chat import customer_tokens


def trending_words(tokens: DataFrame, n: int = 10, days: int = 7) -> DataFrame:
    """The ``n`` words of each UTC day that rise most above what the ``days`` calendar days before it let expect.

    ``expected`` is the word's share of those days' tokens, applied to the day. The score is the
    rise in units of the spread that such a count has by chance. Days without tokens before them, words that don't rise,
    and empty tokens are left out; equal scores go by the word.
    """
    daily = (
        tokens.where("chat_splits != ''")
        .groupBy(utc_date("produced_at").alias("day"), "chat_splits")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    # Each day's counts also count as history for the days that follow.
    later = daily.select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day"), "chat_splits", F.col("cnt").alias("used")
    )
    totals = daily.groupBy("day").agg(F.sum("cnt").alias("all_cnt"))
    totals = totals.join(later.groupBy("day").agg(F.sum("used").alias("all_used")), "day")
    history = later.groupBy("day", "chat_splits").agg(F.sum("used").alias("used"))
    counted = lookup_join(daily.join(history, ["day", "chat_splits"], "left"), totals, "day")
    expected = F.col("all_cnt") * F.coalesce("used", F.lit(0)) / F.col("all_used")
    scored = counted.withColumn("expected", expected).withColumn(
        "score", F.round((F.col("cnt") - F.col("expected")) / F.sqrt(F.col("expected") + 1), 6)
    )
    best = Window.partitionBy("day").orderBy(F.desc("score"), "chat_splits")
    return (
        scored.where("score > 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("day", "rank", "chat_splits", "cnt", "expected", "score")
    )


def trending_chat_words(spark: SparkSession, root: str) -> DataFrame:
    """Each day's ten words that customers use more than in the week before."""
    return trending_words(customer_tokens(table(spark, root, "chat_messages"), table(spark, root, "stop_words")))
