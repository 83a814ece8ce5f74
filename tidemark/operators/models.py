"""Small supervised models built from Spark aggregates and Spark ML logistic regression.

Categorical features are target-encoded: each level's smoothed label mean over the training
rows, computed with a grouped aggregate and joined back (small level tables are broadcast by
adaptive execution, large ones such as users are shuffle-joined with skew splitting). On
training rows a row's own label is left out of its level's mean so the model does not learn
from leaked labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed

# Pseudo-count pulling rare levels toward the overall rate.
SMOOTHING = 20.0
EPS = 1e-6


def target_encode(rows: DataFrame, key: str, label: str, is_train: str, prior: float,
                  smoothing: float = SMOOTHING) -> DataFrame:
    """Add ``<key>_enc`` (logit of the smoothed training-label mean of the row's level) and
    ``<key>_n`` (log of 1 + training rows of that level, excluding the row itself)."""
    own_y = F.when(F.col(is_train), F.col(label)).otherwise(F.lit(0.0))
    own_n = F.when(F.col(is_train), F.lit(1.0)).otherwise(F.lit(0.0))
    stats = (rows.where(F.col(is_train)).groupBy(key)
             .agg(F.sum(label).alias("_s"), F.count("*").cast("double").alias("_c")))
    joined = rows.join(stats, key, "left")
    s = F.coalesce(F.col("_s"), F.lit(0.0)) - own_y
    c = F.coalesce(F.col("_c"), F.lit(0.0)) - own_n
    mean = (s + F.lit(prior * smoothing)) / (c + F.lit(smoothing))
    clipped = F.least(F.greatest(mean, F.lit(EPS)), F.lit(1 - EPS))
    return (joined.withColumn(f"{key}_enc", F.log(clipped / (F.lit(1.0) - clipped)))
            .withColumn(f"{key}_n", F.log1p(c))
            .drop("_s", "_c"))


def fit_and_score(rows: DataFrame, features: Sequence[str], label: str, is_train: str,
                  prob_col: str = "p", max_iter: int = 30) -> DataFrame:
    """Fit logistic regression on training rows; add ``prob_col`` = P(label = 1) to the others."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features",
                                handleInvalid="keep").transform(rows)
    model = LogisticRegression(featuresCol="_features", labelCol=label, maxIter=max_iter,
                               regParam=1e-4).fit(assembled.where(F.col(is_train)))
    scored = model.transform(assembled.where(~F.col(is_train)))
    return scored.withColumn(prob_col, vector_to_array("probability")[1]).drop(
        "_features", "rawPrediction", "probability", "prediction")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once to the shared checkpoint folder and read them back.

    Model fitting reads its input many times; a reliable checkpoint cuts the lineage so
    each pass scans stored rows instead of recomputing the upstream joins, and survives the
    loss of any executor.
    """
    return checkpointed(rows)


def one_hot(rows: DataFrame, key: str) -> DataFrame:
    """Add ``<key>_is``, a vector with a place for each level of ``key``."""
    numbered = StringIndexer(inputCol=key, outputCol="_level", handleInvalid="keep").fit(rows).transform(rows)
    encoder = OneHotEncoder(inputCol="_level", outputCol=f"{key}_is", handleInvalid="keep")
    return encoder.fit(numbered).transform(numbered).drop("_level")


def training_rate(rows: DataFrame, label: str, is_train: str) -> float:
    """Mean label over training rows (a single aggregate value)."""
    value = rows.where(F.col(is_train)).agg(F.avg(label)).first()[0]
    return 0.5 if value is None else float(value)
