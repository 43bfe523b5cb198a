"""Versioned storage for fitted models."""

from pyspark.ml import PipelineModel

from scenebook.sinks.folders import Folder


def save(model: PipelineModel, folder: Folder) -> None:
    """Publish the model as the next version in `folder`."""
    with folder.drafting_next_version() as staging:
        model.save(staging.path)


def load(folder: Folder) -> PipelineModel:
    """Load the latest model version from `folder`."""
    return PipelineModel.load(
        f"{folder.path}/{folder.version_name(folder.latest_version())}"
    )
