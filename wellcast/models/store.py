"""Save and load models with their feature definitions and class order, for standalone scoring."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wellcast.models.base import Model, ClassificationProblem, UniformModel
from wellcast.models.boosting import BoostedModel, DeepBoostedModel
from wellcast.models.deep_forest import DeepForestModel
from wellcast.models.deep_single_tree import DeepTreeModel
from wellcast.models.neighbours import NeighbourModel
from wellcast.models.network import NetworkModel
from wellcast.models.trees import ForestModel, TreeModel
from wellcast.operators.features import FeatureEncoder
from wellcast.sources import files
from wellcast.sources.outputs import VersionedOutput

_MODEL_TYPES = {
    "tree": TreeModel,
    "deep tree": DeepTreeModel,
    "forest": ForestModel,
    "deep forest": DeepForestModel,
    "neighbours": NeighbourModel,
    "network": NetworkModel,
    "boosting": BoostedModel,
    "deep boosting": DeepBoostedModel,
    "uninformed": UniformModel,
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save ``model`` as a new version at ``path``. The previous one stays current until it commits."""
    problem = model.problem
    metadata = {
        "kind": next(
            name
            for name, model_type in _MODEL_TYPES.items()
            if model_type is type(model)
        ),
        "classes": list(problem.classes),
        "key": problem.key,
        "label": problem.label,
        "features": problem.encoder.to_dict(),
    }
    with VersionedOutput(spark, path).new_version() as folder:
        model.write(spark, f"{folder}/learned")
        files.write_json(spark, f"{folder}/model.json", metadata)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest model version saved at ``path``."""
    return load_version(spark, VersionedOutput(spark, path).current())


def load_version(spark: SparkSession, folder: str) -> Model:
    """Load the model from a specific version folder."""
    metadata = files.read_json(spark, f"{folder}/model.json")
    encoder = FeatureEncoder.from_dict(metadata["features"])
    problem = ClassificationProblem(
        encoder, tuple(metadata["classes"]), metadata["key"], metadata["label"]
    )
    return _MODEL_TYPES[metadata["kind"]].read(spark, f"{folder}/learned", problem)
