"""Data mixture recipes, stored as JSON so that they can be reviewed and archived with the run that used them.

{"weights": {"books": 3, "web": 1}, "budget_share": 0.5, "max_epochs": 4, "vocabulary": "byte_bpe_50k.json"}
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketworks.llm.mixing import MixtureConfig


@dataclass(frozen=True)
class Recipe:
    """Mixture settings with `weights` keyed by source name. Unlisted sources, including null, get `other_weight`.

    Sizes are measured in tokens if a `vocabulary` file is set, otherwise in words. See `MixtureConfig` for the other
    fields.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 0.0
    budget_share: float = MixtureConfig.budget_share
    max_epochs: float = MixtureConfig.max_epochs
    vocabulary: str | None = None

    def __post_init__(self) -> None:
        for weight in (*self.weights.values(), self.other_weight):
            if not (isinstance(weight, int | float) and 0 <= weight < math.inf):
                raise ValueError(
                    f"a weight is a finite number that is not negative, unlike {weight!r}"
                )

    def mixture(self, seed: int) -> MixtureConfig:
        """Build a `MixtureConfig` from the recipe's limits and the given seed."""
        return MixtureConfig(self.budget_share, self.max_epochs, seed)

    def weight_table(self, docs: DataFrame) -> DataFrame:
        """Return a (source, weight) row for each source in `docs`.

        Raises `ValueError` if the recipe lists a source that is missing from `docs`, since that is likely a typo.
        """
        weight_rows = [
            (source, float(weight)) for source, weight in self.weights.items()
        ]
        recipe_weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        sources = docs.select(col("source").cast("string")).distinct()
        if missing_sources := sorted(
            row.source
            for row in recipe_weights.join(sources, "source", "left_anti").collect()
        ):
            raise ValueError(
                f"the recipe weighs sources that no document has: {missing_sources}"
            )
        return sources.join(recipe_weights, "source", "left").fillna(
            {"weight": float(self.other_weight)}
        )


def read_recipe(spark: SparkSession, path: str) -> Recipe:
    """Read a recipe from any storage that Spark supports. `weights` is required and unknown settings are rejected."""
    [(text,)] = spark.read.text(path, wholetext=True).collect()
    settings = json.loads(text)
    if unknown_keys := sorted(
        settings.keys() - {setting.name for setting in fields(Recipe)}
    ):
        raise ValueError(f"{path}: unknown settings {unknown_keys}")
    if not settings.get("weights"):
        raise ValueError(f"{path}: a recipe needs weights")
    return Recipe(**settings)
