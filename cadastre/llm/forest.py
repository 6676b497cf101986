"""A random forest trained with Spark ML and evaluated as a native column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cadastre.sinks import filesystem, scratch
from cadastre.sinks.scratch import materialize_and_count

NUM_TREES = 48
MAX_DEPTH = 10
MIN_LEAF_ROWS = 2
SEED = 1


@dataclass(frozen=True)
class RandomForest:
    """A binary classifier stored as feature names and one SQL expression per tree over the feature array ``x``."""

    features: tuple[str, ...]
    trees: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], label: str) -> RandomForest:
        """Train on non-null numeric features and a boolean label. The caller must limit the number of rows.

        Training is deterministic regardless of row order. With empty input, the model always predicts 0.5.
        """
        examples = df.select(
            F.array(*features).cast("array<double>").alias("x"),
            F.col(label).cast("double"),
        )
        examples, count = materialize_and_count(
            examples.repartition(1).sortWithinPartitions("x", label)
        )
        if not count:
            return cls(tuple(features), ("0.5D",))
        classifier = RandomForestClassifier(
            labelCol=label,
            numTrees=NUM_TREES,
            maxDepth=MAX_DEPTH,
            minInstancesPerNode=MIN_LEAF_ROWS,
            seed=SEED,
        )
        model = classifier.fit(
            examples.coalesce(1).withColumn("features", array_to_vector("x"))
        )
        return cls.of(df.sparkSession, model, features)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        model: RandomForestClassificationModel,
        features: Sequence[str],
    ) -> RandomForest:
        """Convert a fitted binary classification model by saving it and reading back its trees."""
        model_path = scratch.new_scratch_path(spark, "forest")
        model.save(model_path)
        node_rows = spark.read.parquet(filesystem.join(model_path, "data")).collect()
        nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
        return cls(
            tuple(features),
            tuple(
                _tree_to_sql(nodes, tree_id, 0) for tree_id in range(model.getNumTrees)
            ),
        )

    def probability(self) -> Column:
        """Return the positive-class probability: the fraction of true labels in a row's leaf, averaged over trees.

        The lambda makes Spark interpret the trees; otherwise codegen would compile them into one huge method.
        """
        values = ", ".join(f"double(`{name}`)" for name in self.features)
        return F.expr(
            f"transform(array(array({values})), x -> {' + '.join(self.trees)})[0] / {len(self.trees)}"
        )


def _tree_to_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)!r}D"
    condition = (
        f"x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    )
    return f"if({condition}, {_tree_to_sql(nodes, tree_id, node.leftChild)}, {_tree_to_sql(nodes, tree_id, node.rightChild)})"
