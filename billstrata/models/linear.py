"""Linear models over categorical columns, fitted with MLlib and scored as a plain column expression.

Feature hashing maps categories to a fixed number of buckets. It needs no vocabulary, so the cost is independent of
cardinality and unseen categories have no effect. Null is treated as its own category.
"""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, pmod, xxhash64

# Number of hash buckets per category, so that categories that collide in one bucket remain distinguishable.
_ROW_COPIES = 2


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input columns: `codes` are categorical features and `numbers` are numeric features used as is."""

    codes: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    buckets: int = 1024

    def _terms(self) -> list[Column]:
        return [
            xxhash64(lit(name), lit(salt), name)
            for name in self.codes
            for salt in range(_ROW_COPIES)
        ]

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the sparse `features` vector used to fit an MLlib estimator."""
        hashing_tf = HashingTF(
            numFeatures=self.buckets, inputCol="_terms", outputCol="_hashed"
        )
        assembler = VectorAssembler(
            inputCols=["_hashed", *self.numbers], outputCol="features"
        )
        return assembler.transform(
            hashing_tf.transform(df.withColumn("_terms", array(*self._terms())))
        )

    def score(self, coefficients: Vector, intercept: float) -> Column:
        """Return a fitted model's linear predictor as an expression that avoids per-row vectors and supports codegen."""
        weights = coefficients.toArray().tolist()
        bucket_weights = expr(
            f"array({', '.join(f'{weight!r}D' for weight in weights[: self.buckets])})"
        )
        # HashingTF and `hash` apply the same Murmur3 function to a long.
        contributions = [
            bucket_weights[pmod(F.hash(term), self.buckets)] for term in self._terms()
        ]
        contributions += [
            col(name) * weight
            for name, weight in zip(self.numbers, weights[self.buckets :])
        ]
        return sum(contributions, lit(intercept))
