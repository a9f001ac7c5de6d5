"""Feature and target specifications, with validation of model input rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from skysift.functions.conditions import CLASSES
from skysift.functions.parsing import is_finite
from skysift.schema import CONDITION, FEATURES


@dataclass(frozen=True)
class FeatureSpec:
    """The features, target and scaling options of a model.

    Attributes:
        numeric: Numeric feature columns, placed after any one-hot features in the vector.
        categorical: Feature columns to one-hot encode.
        target: The column to predict.
        classes: Allowed target values; empty to accept any non-null value.
        scale: Divide each element of the scaled vector by its sample standard deviation.
        centre: Subtract each element's mean before scaling. This makes sparse vectors dense.
    """

    numeric: Sequence[str] = FEATURES
    categorical: Sequence[str] = ()
    target: str = CONDITION
    classes: Sequence[str] = CLASSES
    scale: bool = True
    centre: bool = False

    def __post_init__(self) -> None:
        for name in ("numeric", "categorical", "classes"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if self.target in (*self.numeric, *self.categorical):
            raise ValueError(f"the target {self.target!r} cannot also be a feature")

    @property
    def columns(self) -> list[str]:
        """The target and feature columns required for fitting."""
        return [self.target, *self.numeric, *self.categorical]

    def usable(self, df: DataFrame) -> DataFrame:
        """Return valid rows: all numeric features are finite and the target is an allowed class."""
        return df.filter(self._has_finite_features() & self._has_accepted_label())

    def refused(self, df: DataFrame) -> DataFrame:
        """Return invalid rows, with ``reason`` set to ``bad_feature`` or ``unseen_label``."""
        reason = when(
            ~self._has_finite_features().eqNullSafe(True), "bad_feature"
        ).when(~self._has_accepted_label().eqNullSafe(True), "unseen_label")
        return df.withColumn("reason", reason).filter(col("reason").isNotNull())

    def _has_finite_features(self) -> Column:
        all_finite = lit(True)
        for name in self.numeric:
            all_finite &= is_finite(col(name))
        return all_finite

    def _has_accepted_label(self) -> Column:
        label = col(self.target).cast("string")
        return label.isin(*self.classes) if self.classes else label.isNotNull()


RAW = FeatureSpec(scale=False)
SCALED = FeatureSpec()
STANDARDISED = FeatureSpec(centre=True)
