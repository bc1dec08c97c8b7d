"""A fitted segmentation model that can be saved, loaded and used to score other customers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.sql import literal, named_columns
from tallylake.segmentation.features import BUSINESS_FEATURES
from tallylake.segmentation.kmeans import (
    WeightedPoints,
    fit_kmeans,
    squared_distance_sql,
)
from tallylake.segmentation.scaling import Scaler
from tallylake.storage import exists, read_json, write_json
from tallylake.warehouse.persona_history import PERSONA_BY_CLUSTER, persona_name

MODEL_FILE = "segmentation_model.json"
SEED = 42


@dataclass(frozen=True)
class SegmentationModel:
    """A fitted feature scaler, with the scaled centre and persona name for each cluster ID.

    ``snapshot`` is the date of the summary snapshot used for training, if any.
    """

    scaler: Scaler
    centres: list[list[float]]
    personas: dict[int, str] = field(default_factory=dict)
    snapshot: str | None = None

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the scaled ``point``, its nearest ``cluster_id`` and ``centre``, their ``distance`` and the ``persona``.

        The scaler is not refitted, so each customer's result is independent of the other input rows.
        """
        centres_sql = ", ".join(
            f"array({', '.join(map(literal, centre))})" for centre in self.centres
        )
        return features_df.select(
            "*",
            *named_columns(
                point=self.scaler.point(),
                _squares=f"array({', '.join(map(squared_distance_sql, self.centres))})",
                cluster_id="INT(array_position(_squares, array_min(_squares)) - 1)",
                centre=f"array({centres_sql})[cluster_id]",
                distance="sqrt(array_min(_squares))",
                persona=persona_name("cluster_id", self.personas),
            ),
        ).drop("_squares")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        write_json(spark, f"{model_dir}/{MODEL_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SegmentationModel:
        if not exists(spark, f"{model_dir}/{MODEL_FILE}"):
            raise FileNotFoundError(
                f"No segmentation model is saved in {model_dir}; run the segmentation first"
            )
        payload = read_json(spark, f"{model_dir}/{MODEL_FILE}")
        scaler = Scaler(
            **{name: tuple(values) for name, values in payload["scaler"].items()}
        )
        personas = {
            int(cluster_id): name for cluster_id, name in payload["personas"].items()
        }
        return cls(scaler, payload["centres"], personas, payload.get("snapshot"))


def fit_named_clusters(
    features_df: DataFrame,
    k: int = 3,
    personas: Mapping[int, str] = PERSONA_BY_CLUSTER,
    seed: int = SEED,
) -> SegmentationModel:
    """Fit a model on materialized features with a user-supplied k and persona mapping.

    To keep persona names consistent across fits, cluster IDs are assigned by ascending mean sold quantity: the
    lowest is 1, the next 0, and the rest 2, 3 and so on. This matches the warehouse's persona numbering.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    if unknown_ids := set(personas) - set(range(k)):
        raise ValueError(
            f"The persona mapping names the clusters {sorted(unknown_ids)}, but k is {k}"
        )
    scaler = Scaler.standard(features_df, BUSINESS_FEATURES)
    (fit,) = fit_kmeans(WeightedPoints.of(features_df, scaler, seed), [k])
    lowest, second_lowest, *remaining = fit.centres.tolist()
    return SegmentationModel(
        scaler, [second_lowest, lowest, *remaining], dict(personas)
    )
