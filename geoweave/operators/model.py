"""The match model: blocking rules plus scorer weights, with a fingerprint."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from geoweave.operators.blocking import RULE_POOL
from geoweave.operators.scoring import FEATURES


@dataclass(frozen=True)
class MatchModel:
    rules: tuple[str, ...]
    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = 0.0

    def __post_init__(self):
        unknown = [r for r in self.rules if r not in RULE_POOL]
        unknown += [f for f in self.weights if f not in FEATURES]
        if unknown:
            raise ValueError(f"unknown rules or features: {unknown}")

    def to_json(self) -> str:
        return json.dumps({"rules": list(self.rules),
                           "weights": {k: float(v) for k, v in sorted(self.weights.items())},
                           "intercept": float(self.intercept)}, sort_keys=True)

    @property
    def fingerprint(self) -> str:
        """Stable hash of rules and weights; a stored block index carries it."""
        return hashlib.sha256(self.to_json().encode()).hexdigest()[:16]

    @classmethod
    def from_json(cls, text: str) -> "MatchModel":
        d = json.loads(text)
        return cls(tuple(d["rules"]), {k: float(v) for k, v in d["weights"].items()},
                   float(d["intercept"]))


# A hand-set model for use before any labels exist: block on house number with
# the street's first letter or its Soundex code, and weigh agreement of
# number, street, direction and type.
STARTER_MODEL = MatchModel(
    rules=("num_st1", "num_sdx"),
    weights={"number_equal": 3.0, "number_in_range": 2.0, "number_conflict": -4.0,
             "direction_equal": 1.0, "direction_conflict": -4.0,
             "street_similarity": 6.0, "street_equal": 2.0, "street_prefix": -3.0,
             "street_number_conflict": -5.0, "type_equal": 1.0, "type_conflict": -3.0,
             "unit_conflict": -0.5, "zip_conflict": -1.0, "city_conflict": -0.5},
    intercept=-7.0,
)


def save_model(spark: SparkSession, model: MatchModel, path: str) -> None:
    """Write the model as one JSON row (model text and fingerprint) to ``path``."""
    (spark.createDataFrame([(model.to_json(), model.fingerprint)], "model string, fingerprint string")
     .coalesce(1).write.mode("overwrite").json(path))


def load_model(spark: SparkSession, path: str) -> MatchModel:
    """Read a model written by ``save_model`` and check its fingerprint."""
    row = spark.read.schema("model string, fingerprint string").json(path).where(
        F.col("model").isNotNull()).first()
    if row is None:
        raise FileNotFoundError(f"no model stored at {path}")
    model = MatchModel.from_json(row["model"])
    if model.fingerprint != row["fingerprint"]:
        raise ValueError(f"model at {path} does not match its fingerprint")
    return model
