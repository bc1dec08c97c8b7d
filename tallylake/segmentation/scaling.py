"""Invertible feature scaling. Unlike Spark ML's scalers, these use population standard deviation and exact quartiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallylake.functions.numbers import stable_dispersion
from tallylake.functions.sql import (
    explode_structs,
    literal,
    named_columns,
    named_struct,
)
from tallylake.operators.quantiles import QUARTILES, exact_quantiles
from tallylake.segmentation.features import unpivot_features


@dataclass(frozen=True)
class Scaler:
    """Scales each feature as ``(value - centre) / divisor``, treating nulls as 0 and a zero divisor as 1."""

    features: tuple[str, ...]
    centres: tuple[float, ...]
    divisors: tuple[float, ...]

    @classmethod
    def standard(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit a scaler using the mean and population standard deviation."""
        agg_exprs = {
            name: f"array(if(min({name}) = max({name}), min({name}), avg({name})), {stable_dispersion('stddev_pop', name)})"
            for name in features
        }
        return cls._from(
            features,
            df.fillna(0, list(features))
            .agg(*named_columns(**agg_exprs))
            .first()
            .asDict(),
        )

    @classmethod
    def robust(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit a scaler using the exact median and interquartile range."""
        unpivoted_df = unpivot_features(df.fillna(0, list(features)), features)
        quartiles = exact_quantiles(
            unpivoted_df, ["feature"], "value", QUARTILES
        ).collect()
        return cls._from(
            features, {row.feature: (row.p50, row.p75 - row.p25) for row in quartiles}
        )

    @classmethod
    def _from(
        cls, features: Sequence[str], stats: dict[str, Sequence[float | None]]
    ) -> Scaler:
        centres, divisors = zip(*(stats.get(name, (None, None)) for name in features))
        return cls(
            tuple(features),
            tuple(centre or 0.0 for centre in centres),
            tuple(divisor or 1.0 for divisor in divisors),
        )

    def scaled(self) -> list[str]:
        """Return a SQL expression for each scaled feature."""
        return [
            f"(coalesce({name}, 0) - {literal(centre)}) / {literal(divisor)}"
            for name, centre, divisor in zip(self.features, self.centres, self.divisors)
        ]

    def point(self) -> str:
        return f"array({', '.join(self.scaled())})"

    def unscaled(self, point: Sequence[float]) -> list[float]:
        """Convert a scaled point back to the original feature units."""
        return [
            value * divisor + centre
            for value, centre, divisor in zip(point, self.centres, self.divisors)
        ]


def apply_scalers(
    features_df: DataFrame, standard: Scaler, robust: Scaler
) -> DataFrame:
    """Return one row per customer and feature with the raw, standard-scaled and robust-scaled values."""
    structs = (
        named_struct(
            feature=literal(name),
            raw_value=f"nvl(DOUBLE({name}), 0)",
            standard_value=standard_sql,
            robust_value=robust_sql,
        )
        for name, standard_sql, robust_sql in zip(
            standard.features, standard.scaled(), robust.scaled(), strict=True
        )
    )
    return features_df.selectExpr("customer_id", explode_structs(structs))
