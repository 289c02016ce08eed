"""Training, scoring and validating the boosted-tree escalation classifier
with Spark MLlib.

The model reads the 13 feature-table columns and the two pair statistics in
a fixed order (the order is carried by the assembler inside the saved
pipeline).  Label, forward outcomes and rule flags are never inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadflow import settings

LEAKY_COLUMNS = ("label", "future_volume", "future_tone", "breakout", "hostility")


def aligned(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add any model feature missing from ``df`` as 0.0 (present columns,
    nulls included, are left alone)."""
    present = set(df.columns)
    return df.withColumns({n: F.lit(0.0) for n in names if n not in present})


def classifier_pipeline(features: Sequence[str] = settings.MODEL_FEATURES, label: str = "label",
                        n_trees: int = settings.N_TREES, depth: int = settings.MAX_DEPTH,
                        step: float = settings.LEARNING_RATE, seed: int = settings.SEED,
                        max_bins: int = 256) -> Pipeline:
    """Assembler plus gradient-boosted trees with logistic loss and no class
    weights."""
    leaked = set(features) & set(LEAKY_COLUMNS)
    if leaked:
        raise ValueError(f"features may not include {sorted(leaked)}")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="_features", labelCol=label, maxIter=n_trees, maxDepth=depth,
                        stepSize=step, seed=seed, lossType="logistic", maxBins=max_bins,
                        predictionCol="_pred")
    gbt.setProbabilityCol("_class_probs").setRawPredictionCol("_raw")
    return Pipeline(stages=[assembler, gbt])


ROWS_PER_PARTITION = 200_000


def fit(train: DataFrame, features: Sequence[str] = settings.MODEL_FEATURES, label: str = "label",
        rows_per_partition: int = ROWS_PER_PARTITION, **settings_kw) -> PipelineModel:
    """Fit on the labelled rows of ``train``.

    Boosting runs a few Spark jobs per tree, so the input is cached for the
    fit and spread over partitions sized to the data (about
    ``rows_per_partition`` rows each): a small panel is not split into many
    near-empty tasks, and a large one still uses the whole cluster."""
    data = aligned(train, features).filter(F.col(label).isNotNull()) \
        .withColumn(label, F.col(label).cast("double")).select(*features, label)
    n = data.count()
    parts = max(1, -(-n // rows_per_partition))
    data = data.repartition(parts).persist()
    try:
        return classifier_pipeline(features, label, **settings_kw).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame, features: Sequence[str] = settings.MODEL_FEATURES) -> DataFrame:
    """``df`` plus ``probability`` of label 1."""
    out = model.transform(aligned(df, features))
    return out.withColumn("probability", vector_to_array("_class_probs")[1]) \
              .drop("_features", "_class_probs", "_raw", "_pred")
