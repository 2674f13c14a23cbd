"""Convert trained trees to an MLlib model so they can be scored, saved and loaded natively."""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftermath.plans.staging import get_scratch_dir
from aftermath.sources import files
from aftermath.sources.formats import write_files

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: long, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


@dataclass
class Node:
    """A decision tree node with the sample `weight` and label sum (`total`) of its rows.

    Rows whose `feature` bin is at most `bin` go to the child at index `left`. Leaves have no split.
    """

    depth: int
    weight: float = 0.0
    total: float = 0.0
    feature: int = -1
    bin: int = -1
    gain: float = -1.0
    left: int = -1
    right: int = -1


def to_mllib_forest(
    spark: SparkSession,
    trees: Sequence[Sequence[Node]],
    thresholds: Sequence[Sequence[float]],
    depth: int,
) -> RandomForestRegressionModel:
    """Build an MLlib forest via a scratch directory, since MLlib only loads trees from files.

    Nodes must precede their children. Impurity is left as NaN because prediction does not use it.
    """

    def build_metadata(
        class_name: str, params: dict[str, int], **extra_fields: int
    ) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "paramMap": {"impurity": "variance", "maxDepth": depth, **params},
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_fields)

    def serialize_node(node_id: int, node: Node) -> dict[str, object]:
        threshold = [thresholds[node.feature][node.bin]] if node.left > 0 else []
        return {
            "id": node_id,
            "prediction": node.total / max(node.weight, 1),
            "impurity": math.nan,
            "impurityStats": [node.weight, node.total, math.nan],
            "rawCount": int(node.weight),
            "gain": node.gain,
            "leftChild": node.left,
            "rightChild": node.right,
            "split": (node.feature, threshold, -1),
        }

    def write_parquet(subdir: str, rows: list[dict], schema: str) -> None:
        table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
        write_files(spark.createDataFrame(table), f"{model_dir}/{subdir}", "parquet")

    model_dir = get_scratch_dir(spark)
    node_rows = [
        {"treeID": tree_id, "nodeData": serialize_node(node_id, node)}
        for tree_id in range(len(trees))
        for node_id, node in enumerate(trees[tree_id])
    ]
    tree_rows = [
        {
            "treeID": tree_id,
            "metadata": build_metadata("DecisionTreeRegressionModel", {}),
            "weights": 1.0,
        }
        for tree_id in range(len(trees))
    ]
    write_parquet("data", node_rows, _NODES_SCHEMA)
    write_parquet("treesMetadata", tree_rows, _TREES_SCHEMA)
    forest_params = {"numTrees": len(trees)}
    forest_metadata = build_metadata(
        "RandomForestRegressionModel",
        forest_params,
        numFeatures=len(thresholds),
        **forest_params,
    )
    files.write_text(spark, f"{model_dir}/metadata/part-00000", forest_metadata)
    return RandomForestRegressionModel.load(model_dir)
