"""Linear and logistic regression, fitted with MLlib and scored as plain column expressions over the coefficients.

The input is read once and averaged into bins of similar feature values, and every training pass reads only the bins.
All rows contribute to the model, but the cost of fitting depends on the number of bins rather than rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    exp,
    expr,
    get,
    greatest,
    lit,
    rint,
    sort_array,
)

from lakewright.errors import MissingInputError
from lakewright.functions.numbers import nested_literal, doubles
from lakewright.workspace import Stored, store

# MLlib regularizes all coefficients equally. The penalty is meant for rare categories but would also bias the slopes.
# Numeric features are scaled up by this factor, so that their coefficients are too small to be affected.
NUMBER_SCALE = 100


CategoryCodes = Mapping[str, Sequence[int]]


def _category_index(name: str, codes: Sequence[int]) -> Column:
    """Return a code's 1-based index in `codes`. Unseen codes map to 0, and null maps to `len(codes) + 1`."""
    index = array_position(
        nested_literal(codes, "array<bigint>"), col(name).cast("bigint")
    )
    return coalesce(index, lit(len(codes) + 1)).cast("int")


@dataclass(frozen=True)
class FeatureSpec:
    """Feature column names. `numbers` are numeric features, which must be finite and non-null.

    `categories` are integer-coded categorical features. Each code seen in training gets its own coefficient, as does
    null. Unseen codes have no effect on the prediction.

    `steps` maps a numeric feature, or "label", to its bin width. By default, only equal values share a bin.
    """

    numbers: Sequence[str]
    categories: Sequence[str] = ()
    steps: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with a slope per numeric feature and an effect per level of each categorical feature."""

    intercept: float
    slopes: dict[str, float]
    codes: CategoryCodes
    effects: dict[str, list[float]]

    def predict(self) -> Column:
        """Return the linear prediction as an expression over the model's feature columns."""
        terms = [col(name) * slope for name, slope in self.slopes.items()]
        terms += [
            get(doubles(effects), _category_index(name, self.codes[name]))
            for name, effects in self.effects.items()
        ]
        return sum(terms, lit(self.intercept))

    def chance(self) -> Column:
        """Return the predicted probability for a logistic model."""
        return 1 / (1 + exp(-self.predict()))


def _aggregate_training_bins(
    df: DataFrame,
    features: FeatureSpec,
    label: Column,
    weight: Column,
    keep_labels_apart: bool,
) -> Stored:
    """Aggregate to one row per bin, or per bin and label, with total `weight` and mean numeric features and `label`.

    The result's `measures` hold the total weight and the distinct codes of each categorical feature.
    """
    feature_cols = [*features.numbers, *features.categories]
    train_df = df.select(
        *feature_cols,
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )

    def bin_column(name: str) -> Column:
        bin_width = features.steps.get(name)
        return (rint(col(name) / bin_width) if bin_width else col(name)).alias(
            f"{name}_cell"
        )

    mean_cols = [*features.numbers, "label"]
    keys = [
        *features.categories,
        *map(bin_column, mean_cols if keep_labels_apart else features.numbers),
    ]
    means = [
        expr(f"sum({name} * weight) / sum(weight) AS {name}") for name in mean_cols
    ]
    bins_df = train_df.groupBy(*keys).agg(*means, F.sum("weight").alias("weight"))
    codes = {name: sort_array(collect_set(name)) for name in features.categories}
    bins = store(bins_df.select(train_df.columns), weight=F.sum("weight"), **codes)
    if not bins.row_count:
        raise MissingInputError("there are no rows to learn from")
    return bins


def _with_feature_vector(bins: Stored, features: FeatureSpec) -> DataFrame:
    """Add a `features` vector to the bins: scaled numeric features, then one-hot encoded categorical features."""

    def index_category(name: str) -> Column:
        ml_attr = {"type": "nominal", "num_vals": len(bins.measures[name]) + 2}
        return _category_index(name, bins.measures[name]).alias(
            f"{name}_slot", metadata={"ml_attr": ml_attr}
        )

    scaled_cols = {
        f"{name}_scaled": col(name) * NUMBER_SCALE for name in features.numbers
    }
    bins_df = bins.rows.select(
        "*", *map(index_category, features.categories)
    ).withColumns(scaled_cols)
    one_hot_cols = [f"{name}_flags" for name in features.categories]
    if one_hot_cols:
        encoder = OneHotEncoder(
            inputCols=[f"{name}_slot" for name in features.categories],
            outputCols=one_hot_cols,
        )
        bins_df = encoder.setDropLast(False).fit(bins_df).transform(bins_df)
    return VectorAssembler(
        inputCols=[*scaled_cols, *one_hot_cols], outputCol="features"
    ).transform(bins_df)


def _to_linear_model(
    ml_model: LinearRegressionModel | LogisticRegressionModel,
    features: FeatureSpec,
    bins: Stored,
) -> LinearModel:
    coefficients = iter(ml_model.coefficients.toArray().tolist())
    slopes = {name: next(coefficients) * NUMBER_SCALE for name in features.numbers}
    codes = {name: bins.measures[name] for name in features.categories}
    effects = {
        name: list(islice(coefficients, len(known_codes) + 2))
        for name, known_codes in codes.items()
    }
    return LinearModel(ml_model.intercept, slopes, codes, effects)


def fit_linear(
    df: DataFrame,
    features: FeatureSpec,
    label: Column,
    weight: Column | None = None,
    prior_rows: float = 1,
    refits: int = 0,
    usual_error: float = 1,
) -> LinearModel:
    """Fit least squares, shrinking category effects toward 0 with a prior of `prior_rows` rows to stabilize rare ones.

    Each of the `refits` downweights rows whose absolute residual in the previous fit exceeds `usual_error` (Huber
    weighting), so that a few outlier labels cannot distort the model.
    """
    bins = _aggregate_training_bins(
        df,
        features,
        label,
        lit(1) if weight is None else weight,
        keep_labels_apart=refits > 0,
    )
    train_df = _with_feature_vector(bins, features)
    reg_param = prior_rows / bins.measures["weight"]
    estimator = LinearRegression(
        weightCol="weight", standardization=False, regParam=reg_param
    )
    model = _to_linear_model(estimator.fit(train_df), features, bins)
    for _ in range(refits):
        huber_weight = usual_error / greatest(
            F.abs(col("label") - model.predict()), lit(usual_error)
        )
        model = _to_linear_model(
            estimator.fit(train_df.withColumn("weight", col("weight") * huber_weight)),
            features,
            bins,
        )
    return model


def fit_logistic(
    df: DataFrame, features: FeatureSpec, label: Column, prior_rows: float = 1
) -> LinearModel:
    """Fit a logistic regression on a boolean label. Use `chance()` on the result to predict probabilities."""
    bins = _aggregate_training_bins(df, features, label, lit(1), keep_labels_apart=True)
    reg_param = prior_rows / bins.measures["weight"]
    estimator = LogisticRegression(
        weightCol="weight", standardization=False, regParam=reg_param, tol=1e-4
    )
    return _to_linear_model(
        estimator.fit(_with_feature_vector(bins, features)), features, bins
    )
