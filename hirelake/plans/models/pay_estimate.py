"""Income estimation for vacancies with no stated pay."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile,
)

from hirelake.functions.text import words
from hirelake.plans.models.holdout import (
    TEST,
    TRAIN,
    in_split,
    report,
    assign_split,
    prefix_tokens,
    with_features,
)
from hirelake.sources.scratch import materialize

NUM_FEATURES = 2**16
# Clip training incomes to these quantiles to limit outliers such as hourly rates and extra zeros.
_INLIER_QUANTILE_RANGE = (0.015, 0.99)


def estimate_incomes(
    priced: DataFrame, folder: str, features: int = NUM_FEATURES
) -> DataFrame:
    """Fit a ridge regression of log income on title, requirements, area and employer.

    The model is saved as ``model`` under ``folder``. Its test error and that of a median baseline
    are saved as ``evaluation.json``. Returns each vacancy's split and ``estimated_income``,
    which defaults to 1 if there is no training data.
    """
    labelled = priced.withColumns(
        {
            "split": assign_split(col("income") > 0, "unpaid"),
            "log_income": log("income"),
        }
    )
    examples = with_features(labelled, _tokens(), features)
    examples = materialize(
        examples.select("vac_id", "split", "log_income", "features"), "examples"
    )
    training = examples.filter(in_split(TRAIN))
    # Rounding to 1% lowers the cardinality enough to compute exact, deterministic quantiles.
    rounded = F.round("log_income", 2)
    (quantiles,) = training.agg(
        percentile(rounded, [*_INLIER_QUANTILE_RANGE, 0.5])
    ).first()
    if not quantiles:
        return examples.select("vac_id", "split", lit(1.0).alias("estimated_income"))
    lower_bound, upper_bound, median = quantiles

    def clip(column: str) -> Column:
        return least(greatest(column, lit(lower_bound)), lit(upper_bound))

    ridge = LinearRegression(
        regParam=0.0002, maxIter=15, solver="l-bfgs", standardization=False
    )
    ridge.fit(training.withColumn("label", clip("log_income"))).save(f"{folder}/model")
    predictions = LinearRegressionModel.load(f"{folder}/model").transform(examples)

    def mean_absolute_error(prediction: Column) -> Column:
        return avg(F.abs(prediction - col("log_income")))

    metrics = predictions.filter(in_split(TEST)).agg(
        count("*").alias("test_rows"),
        mean_absolute_error(clip("prediction")).alias("test_error"),
        mean_absolute_error(lit(median)).alias("baseline_error"),
    )
    report(metrics, folder)
    return predictions.select(
        "vac_id", "split", exp(clip("prediction")).alias("estimated_income")
    )


def _tokens() -> Column:
    return concat(
        prefix_tokens("title", words("vac_name")),
        words("vac_requirements"),
        prefix_tokens("area", array("area_name")),
        prefix_tokens("employer", array(col("employer_id").cast("string"))),
    )
