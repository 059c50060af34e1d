"""Save and load a model with its preprocessing, feature list and threshold."""

import json
from dataclasses import asdict, dataclass

from returnscope.models.base import ConstantModel, Model
from returnscope.models.encoding import Encoder, FeatureSet
from returnscope.models.ensembles import Trees
from returnscope.models.logistic import LogisticModel
from returnscope.models.trees import TreeModel
from returnscope.runtime import files
from returnscope.runtime.warehouse import Warehouse


@dataclass(frozen=True)
class SavedModel:
    """A model loaded from ``folder``. ``threshold`` is None if no decision threshold was saved.

    ``kind`` is 'baseline', 'logistic', 'forest' or 'boosted'.
    """

    model: Model
    kind: str
    features: list[str]
    threshold: float | None
    folder: str

    @property
    def trees_folder(self) -> str:
        """The directory containing a tree model's nodes in Spark ML's format."""
        return f"{self.folder}/trees"


def save_model(
    warehouse: Warehouse,
    name: str,
    model: Model,
    features: FeatureSet,
    threshold: float | None = None,
) -> SavedModel:
    """Atomically replace the model ``name`` and return it reloaded from storage."""
    with warehouse.replacing(name) as folder:
        if isinstance(model, TreeModel):
            kind = "boosted" if model.is_boosted else "forest"
            state = {"encoder": asdict(model.encoder)}
            model.trees.copy_to(f"{folder}/trees")
        else:
            kind = "logistic" if isinstance(model, LogisticModel) else "baseline"
            state = asdict(model)
        spec = {
            "kind": kind,
            "features": features.names,
            "threshold": threshold,
            "state": state,
        }
        files.create_text(
            warehouse.spark, f"{folder}/model.json", json.dumps(spec, indent=2)
        )
    return load_model(warehouse, name)


def load_model(warehouse: Warehouse, name: str) -> SavedModel:
    """Load the latest model saved under ``name`` by ``save_model``."""
    folder = warehouse.location(name)
    spec = json.loads(files.read_text(warehouse.spark, f"{folder}/model.json"))
    kind, state = spec["kind"], spec["state"]
    encoder = Encoder(**state.pop("encoder"))
    if kind in ("forest", "boosted"):
        model = TreeModel(
            encoder, Trees(warehouse.spark, f"{folder}/trees", kind == "boosted")
        )
    else:
        model = (LogisticModel if kind == "logistic" else ConstantModel)(
            encoder, **state
        )
    return SavedModel(model, kind, spec["features"], spec["threshold"], folder)
