"""Versioned persistence for trained models."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from cubewright.filesystem import HadoopPath


class ModelStore:
    """Stores versions of one model under `folder`. A version is visible only once fully written."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._models = HadoopPath(spark, folder) / "models"
        self._versions = HadoopPath(spark, folder) / "versions"

    def save(self, model: PipelineModel) -> PipelineModel:
        """Save a new version and return that same version, reloaded from storage."""
        model_id = uuid4().hex
        model.save(str(self._models / model_id))
        (self._versions / f"{len(self._versions.names()):06d}").create_text(model_id)
        return self._load(model_id)

    def latest(self) -> PipelineModel:
        versions = self._versions.names()
        if not versions:
            raise FileNotFoundError(f"no model has been stored in {self._models}")
        return self._load((self._versions / versions[-1]).read_text())

    def _load(self, model_id: str) -> PipelineModel:
        return PipelineModel.load(str(self._models / model_id))
