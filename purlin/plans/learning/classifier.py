"""Train, save and apply a decision tree on low-cardinality integer features.

Because the features are bucketized, any number of examples aggregates to a bounded table of feature
combinations and label counts. The tree is fitted to that table with the counts as sample weights.
This produces the same tree as training on all examples, takes one pass over them instead of one per
tree level, and is independent of how they are partitioned.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purlin.functions.values import is_finite
from purlin.sources.files import Location
from purlin.workspace import checkpoint

log = logging.getLogger(__name__)

UNKNOWN_BUCKET = -1
MAX_CLASSES = 1000


def bucketize(value: Column, low: float, high: float, num_buckets: int) -> Column:
    """Bin a value into equal-width buckets numbered 1 to ``num_buckets``.

    Out-of-range values map to 0 or ``num_buckets + 1``; null and non-finite values map to -1.
    """
    bucket = F.width_bucket(value, F.lit(float(low)), F.lit(float(high)), num_buckets)
    return F.when(is_finite(value), bucket).otherwise(UNKNOWN_BUCKET).cast("int")


def is_held_out(roof_id_col: str = "roof_id") -> Column:
    """Flag every fifth roof for the test set. All site models of a roof are in the same split."""
    return (F.col(roof_id_col) % 5).eqNullSafe(0)


def train(
    examples: DataFrame,
    feature_cols: Sequence[str],
    depth: int,
    least_leaf_share: float,
    max_classes: int = MAX_CLASSES,
) -> PipelineModel | None:
    """Fit a tree to rows that have a ``label`` and are not ``held_out``; return None if there are none.

    Each label is a class. Since labels may be free text, any beyond the ``max_classes`` most frequent
    are merged into the last class, which is named after its most frequent label.
    """
    train_df = examples.filter("label IS NOT NULL AND NOT held_out")
    counts = checkpoint(
        train_df.groupBy(*feature_cols, "label").agg(F.count("*").alias("weight"))
    )
    label_totals = counts.groupBy("label").agg(F.sum("weight").alias("total"))
    classes = [
        row.label
        for row in label_totals.orderBy(F.desc("total"), "label").take(max_classes)
    ]
    if not classes:
        return None

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    class_index = F.pmod(
        F.array_position(F.lit(classes), F.col("label")) - 1, len(classes)
    )
    indexed_df = counts.select(
        "*", class_index.cast("double").alias("class", metadata=label_metadata)
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    tree = DecisionTreeClassifier(
        labelCol="class",
        weightCol="weight",
        maxDepth=depth,
        minWeightFractionPerNode=least_leaf_share,
        # A high bin count prevents Spark from choosing split points from a sample.
        maxBins=4096,
        probabilityCol="",
        rawPredictionCol="",
        seed=0,
    ).fit(assembler.transform(indexed_df))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=classes
    )
    return PipelineModel([assembler, tree, label_converter])


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add a ``predicted`` column, which is null only if there was no training data."""
    if model is None:
        return examples.withColumn("predicted", F.lit(None).cast("string"))
    return model.transform(examples).select(*examples.columns, "predicted")


def evaluate_held_out(predictions: DataFrame) -> dict[str, float | None]:
    """Return the row count and prediction accuracy of the labelled held-out rows."""
    test_df = predictions.filter("label IS NOT NULL AND held_out")
    metrics = test_df.selectExpr(
        "count(*) AS examples", "avg(int(predicted = label)) AS accuracy"
    )
    return metrics.first().asDict()


def load_model(model_dir: str) -> PipelineModel:
    """Load the model saved by ``train_and_predict``, to score later loads with ``predict``."""
    return PipelineModel.load(f"{model_dir}/model")


def train_and_predict(
    examples: DataFrame,
    feature_cols: Sequence[str],
    model_dir: str,
    depth: int,
    least_leaf_share: float,
) -> DataFrame:
    """Train, save the model and its ``accuracy.json`` in a folder, and predict for every row."""
    examples = checkpoint(examples)
    model = train(examples, feature_cols, depth, least_leaf_share)
    predictions = predict(model, examples)
    if model is not None:
        model.write().overwrite().save(f"{model_dir}/model")
        metrics = evaluate_held_out(predictions)
        Location(examples.sparkSession, f"{model_dir}/accuracy.json").write_text(
            json.dumps(metrics)
        )
        log.info("Saved a model in %s; on held-out rows: %s", model_dir, metrics)
    return predictions.drop(*feature_cols)
