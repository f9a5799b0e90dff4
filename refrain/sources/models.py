"""Saving and loading fitted models together with their label list."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.tuning import CrossValidatorModel


def save_model(model, path: str) -> None:
    """Write any fitted ML model or pipeline, replacing earlier content at ``path``."""
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    """Reload a saved pipeline model."""
    return PipelineModel.load(path)


def load_tuned(path: str) -> CrossValidatorModel:
    """Reload a fitted cross-validator; ``.bestModel`` scores and ``.avgMetrics`` pair with its grid."""
    return CrossValidatorModel.load(path)


def model_labels(model: PipelineModel) -> list[str]:
    """The label list saved with a genre model (its final index-to-name stage)."""
    for stage in reversed(model.stages):
        if isinstance(stage, IndexToString):
            return list(stage.getLabels())
    raise ValueError("the model carries no label list")
