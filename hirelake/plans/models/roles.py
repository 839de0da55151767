"""Role classification, trained on the descriptions that employers have labelled."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat, count, lit, lower, transform, trim

from hirelake.functions.markup import replace_markup_with_spaces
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

NUM_FEATURES = 2**15


def predict_roles(
    details: DataFrame, folder: str, features: int = NUM_FEATURES
) -> DataFrame:
    """Classify every description by its words and skills, using naive Bayes.

    Naive Bayes trains in one pass and is robust to label noise. The model is saved as ``model``
    under ``folder``, and its test accuracy as ``evaluation.json``. Returns each description's split
    and ``predicted_role``, which is null if there is no training data.
    """
    labelled = details.withColumn(
        "split", assign_split(col("role_label").isNotNull(), "unlabelled")
    )
    featurized = with_features(labelled, _tokens(), features)
    examples = materialize(
        featurized.select("detail_id", "split", "role_label", "features")
    )
    training = examples.filter(in_split(TRAIN))
    indexer = StringIndexer(inputCol="role_label", outputCol="label").fit(training)
    if not indexer.labels:
        null_role = lit(None).cast("string").alias("predicted_role")
        return examples.select("detail_id", "split", null_role)

    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_role", labels=indexer.labels
    )
    pipeline = Pipeline(stages=[NaiveBayes(smoothing=0.02), decoder])
    pipeline.fit(indexer.transform(training)).save(f"{folder}/model")
    predictions = PipelineModel.load(f"{folder}/model").transform(examples)

    is_correct = (col("predicted_role") == col("role_label")).cast("double")
    test = predictions.filter(in_split(TEST))
    report(
        test.agg(count("*").alias("test_rows"), avg(is_correct).alias("accuracy")),
        folder,
    )
    return predictions.select("detail_id", "split", "predicted_role")


def _tokens() -> Column:
    skills = transform("key_skills", lambda skill: trim(lower(skill)))
    return concat(
        words(replace_markup_with_spaces("description_html")),
        prefix_tokens("skill", skills),
    )
