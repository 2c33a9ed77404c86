"""Save and load fitted pipeline steps, so that later jobs score rows exactly as the training job did."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any, get_args

from pyspark.sql import DataFrame

from tablewright.operators.encoding import OneHotEncoder
from tablewright.operators.kmeans import KMeansModel
from tablewright.operators.missing import Imputer
from tablewright.operators.regression import LinearModel
from tablewright.operators.scaling import LinearScaler, QuantileScaler
from tablewright.sources import files
from tablewright.sources.versions import VersionedFolder

Step = (
    Imputer | OneHotEncoder | LinearScaler | QuantileScaler | LinearModel | KMeansModel
)

STEP_TYPES = {step_type.__name__: step_type for step_type in get_args(Step)}
MODEL_FILE = "model.json"


def save_steps(folder: VersionedFolder, steps: Sequence[Step], **metadata: Any) -> None:
    """Publish the steps as a new version of ``folder``, serialized as readable JSON at full precision.

    ``metadata`` is written to that version's manifest.
    """
    model_json = json.dumps(
        [{"type": type(step).__name__, "state": asdict(step)} for step in steps],
        indent=2,
    )
    folder.publish(
        lambda path: files.write_text(
            folder.spark, files.join_path(path, MODEL_FILE), model_json
        ),
        **metadata,
    )


def load_steps(folder: VersionedFolder) -> list[Step]:
    """Load the steps from the latest version of ``folder``."""
    version = folder.latest()
    model_json = version and files.read_text(
        folder.spark, files.join_path(version.path, MODEL_FILE)
    )
    if not model_json:
        raise FileNotFoundError(f"{folder.path} holds no saved model")
    return [
        STEP_TYPES[step["type"]](**step["state"]) for step in json.loads(model_json)
    ]


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply each step's transform to ``df`` in order."""
    for step in steps:
        df = step.transform(df)
    return df
