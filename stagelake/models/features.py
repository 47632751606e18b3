"""Linear model features, defined once in SQL for both training and inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Features:
    """Numeric or Boolean SQL ``terms``, and ``levels`` mapping zero-indexed categorical columns to their cardinality.

    Categorical columns are one-hot encoded. A missing term is imputed as 0; a missing level encodes as all zeros.
    """

    terms: Sequence[str] = ()
    levels: Mapping[str, int] = field(default_factory=dict)

    def vector(self) -> Column:
        """Build the ``features`` vector column used to fit an estimator."""
        one_hot_exprs = [
            f"transform(sequence(0, {cardinality - 1}), level -> double(level <=> {name}))"
            for name, cardinality in self.levels.items()
        ]
        concat_args = ", ".join([f"array({', '.join(self._values())})", *one_hot_exprs])
        return array_to_vector(expr(f"concat({concat_args})")).alias("features")

    def linear_score(self, model: Model) -> Column:
        """Return a fitted model's linear predictor: intercept plus weighted features, before any link function.

        This is the computation behind ``model.transform``, but it runs in generated code and avoids
        building a vector for every row.
        """
        weights = (f"{float(weight)!r}D" for weight in model.coefficients.toArray())
        summands = [f"{float(model.intercept)!r}D"]
        summands += [f"{next(weights)} * {value}" for value in self._values()]
        for name, cardinality in self.levels.items():
            level_weights = ", ".join(islice(weights, cardinality))
            summands.append(f"coalesce(get(array({level_weights}), int({name})), 0D)")
        return expr(" + ".join(summands))

    def _values(self) -> list[str]:
        return [f"coalesce(nanvl(double({term}), 0D), 0D)" for term in self.terms]
