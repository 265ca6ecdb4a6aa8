"""Learning who is speaking from message text.

Some chat messages carry a missing or odd speaker indicator (empty, 'C',
'customer'). A text classifier trained on the messages marked exactly 'c'
(customer) or 'a' (agent) labels them. Training and scoring are MLlib
pipeline stages (tokenize, hashed term frequencies, IDF, logistic
regression), so both run distributed over the whole topic.

Labelled messages are split by a hash of their record key into training,
validation and test parts. Several regularization strengths are fitted on
the training part and compared on the validation part with the constant
model that always answers the more frequent role; the best one is kept, so
the classifier never does worse than that baseline when the text carries
little signal. The test part measures the kept model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.plans.chat import messages
from skein.sources.chat import AGENT, CUSTOMER

# Labelled messages fall into this many hash buckets: 0 is the test part,
# 1 the validation part, the rest train.
BUCKETS = 5

REG_PARAMS = (0.01, 0.1, 1.0)


def _is_labelled() -> Column:
    return F.col("agentcustind").isin(CUSTOMER, AGENT)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("kafka_partition", "kafka_offset", "pos"), F.lit(BUCKETS))


def text_features(features: int = 1 << 16) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="chattext", outputCol="words", pattern=r"\s+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features"),
        ]
    )


def regression(reg_param: float) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=reg_param)


@dataclass
class SpeakerModel:
    """A fitted text pipeline, or the constant answer ``majority`` when ``pipeline`` is None."""

    pipeline: PipelineModel | None
    majority: float
    customer_rate: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (1.0 customer, 0.0 agent) and ``p_customer``."""
        if self.pipeline is None:
            return df.withColumn("prediction", F.lit(self.majority)).withColumn(
                "p_customer", F.lit(self.customer_rate)
            )
        scored = self.pipeline.transform(df)
        return scored.withColumn("p_customer", vector_to_array("probability")[1])


def training_rows(msgs: DataFrame) -> DataFrame:
    """Labelled messages with text: label 1.0 for customer, 0.0 for agent, and their hash bucket."""
    return (
        msgs.where(_is_labelled() & F.col("chattext").isNotNull())
        .withColumn("label", (F.col("agentcustind") == CUSTOMER).cast("double"))
        .withColumn("bucket", _bucket())
    )


def accuracy(model: SpeakerModel, rows: DataFrame) -> float:
    scored = model.score(rows)
    value = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return float(value or 0.0)


def fit(msgs: DataFrame) -> SpeakerModel:
    """Pick the best of the regularized pipelines and the constant model on the validation part.

    All of them learn from the same features, which are made once.
    """
    rows = training_rows(msgs)
    text = text_features().fit(rows.where(F.col("bucket") >= 2))
    prepared = text.transform(rows.where(F.col("bucket") >= 1)).select("bucket", "label", "features").persist()
    train = prepared.where(F.col("bucket") >= 2)
    valid = prepared.where(F.col("bucket") == 1)
    rate = float(train.agg(F.avg("label")).first()[0] or 0.0)
    best = SpeakerModel(None, 1.0 if rate >= 0.5 else 0.0, rate)
    best_acc = accuracy(best, valid)
    for reg in REG_PARAMS:
        fitted = regression(reg).fit(train)
        acc = accuracy(SpeakerModel(PipelineModel([fitted]), best.majority, rate), valid)
        if acc > best_acc:
            best, best_acc = SpeakerModel(PipelineModel([*text.stages, fitted]), best.majority, rate), acc
    prepared.unpersist()
    return best


def holdout_accuracy(msgs: DataFrame, model: SpeakerModel) -> DataFrame:
    """Accuracy of ``model`` on the test part, with that part's customer rate."""
    test = training_rows(msgs).where(F.col("bucket") == 0)
    scored = model.score(test)
    return scored.agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("customer_rate"),
    )


def label_speakers(msgs: DataFrame, model: SpeakerModel) -> DataFrame:
    """Predicted speaker for every message whose indicator is missing or odd."""
    odd = msgs.where(~_is_labelled() | F.col("agentcustind").isNull()).withColumn(
        "chattext", F.coalesce(F.col("chattext"), F.lit(""))
    )
    scored = model.score(odd)
    return scored.select(
        "kafka_partition",
        "kafka_offset",
        "pos",
        "id",
        "agentcustind",
        F.when(F.col("prediction") == 1.0, F.lit(CUSTOMER)).otherwise(F.lit(AGENT)).alias("predicted_role"),
        F.col("p_customer").cast("double").alias("p_customer"),
    )


def speaker_role_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on clearly labelled messages and label those with a missing or odd indicator."""
    msgs = messages(spark, root).persist()
    return label_speakers(msgs, fit(msgs))
