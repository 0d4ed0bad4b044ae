"""MLlib gradient-boosted trees as an alternative training backend and a source of models to explain."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get

from mergecast.concurrency import map_concurrently
from mergecast.operators.boosting import FitSpec
from mergecast.operators.pull_requests import LABEL
from mergecast.operators.trees import LEAF, Ensemble
from mergecast.sources.storage import (
    join_path,
    resolve_output_folder,
    get_shared_folder,
)


def from_mllib(spark: SparkSession, model: GBTClassificationModel) -> Ensemble:
    """Convert an MLlib model to an ``Ensemble`` that predicts the same probabilities.

    The Python API does not expose tree nodes, so they are read from the saved model. MLlib's log-odds are
    twice the weighted sum of its trees. Gains are scaled by tree weight, since MLlib's own feature
    importances understate the contribution of the first tree, which has no shrinkage.
    """
    path = resolve_output_folder(spark, None, "mllib-model")
    model.save(path)
    nodes_df = spark.read.parquet(join_path(path, "data")).select(
        "treeID", "nodeData.*"
    )
    nodes = (
        nodes_df.select(
            *(
                "treeID",
                "id",
                "prediction",
                "gain",
                "leftChild",
                "rightChild",
                "split.featureIndex",
            ),
            get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            get("impurityStats", 0).alias("cover"),
            (col("split.numCategories") >= 0).alias("categorical"),
        )
        .toArrow()
        .to_pandas()
        .sort_values(["treeID", "id"], ignore_index=True)
    )
    if nodes.categorical.any():
        raise ValueError("models with categorical splits are not supported")

    node_index = np.arange(len(nodes))
    is_leaf = nodes.leftChild < 0
    tree_offset = node_index - nodes.id
    tree_weight = np.array(model.treeWeights)[nodes.treeID]
    columns = {
        "feature": np.where(is_leaf, LEAF, nodes.featureIndex),
        "threshold": np.where(is_leaf, 0, nodes.threshold),
        "left": np.where(is_leaf, node_index, tree_offset + nodes.leftChild),
        "right": np.where(is_leaf, node_index, tree_offset + nodes.rightChild),
        "value": np.where(is_leaf, 2 * tree_weight * nodes.prediction, 0),
        "cover": nodes.cover,
        "gain": np.where(is_leaf, 0, tree_weight * nodes.gain * nodes.cover),
    }
    return Ensemble.from_columns(0.0, node_index[nodes.id == 0], columns)


def fit_ensembles(
    rows: DataFrame,
    features: Column,
    fits: Sequence[FitSpec],
    seed: int = 42,
    max_bins: int = 64,
) -> list[Ensemble]:
    """Train one ``GBTClassifier`` per fit spec, running several concurrently.

    MLlib has no equivalent of ``criterion``, ``l2`` or ``min_leaf_weight``, so these settings are ignored.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    features_df = rows.withColumn("_features", features)

    def train(spec: FitSpec) -> Ensemble:
        vector = array_to_vector(
            array(*(col("_features")[column] for column in spec.columns))
        )
        classifier = GBTClassifier(
            labelCol=LABEL,
            maxIter=spec.settings.n_trees,
            maxDepth=spec.settings.max_depth,
            stepSize=spec.settings.learning_rate,
            subsamplingRate=spec.settings.subsample,
            minInstancesPerNode=spec.settings.min_leaf_rows,
            maxBins=max_bins,
            seed=seed,
        )
        return from_mllib(
            spark,
            classifier.fit(
                features_df.where(spec.where).select(vector.alias("features"), LABEL)
            ),
        )

    return map_concurrently(spark, train, fits)
