"""Predictive models over issues, trained and applied with Spark ML.

Both models turn an issue into one feature vector: hashed term frequencies of
its summary and description (weighted by IDF), one-hot issue type and project,
and, where asked, numeric activity in the first days after creation. Hashing
keeps the vocabulary out of driver memory; every stage fits and transforms as
distributed Spark jobs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import Evaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]

TEXT_FEATURES = 1 << 14
EARLY_DAYS = 7


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("__text", F.concat_ws(" ", F.coalesce("summary", F.lit("")), F.coalesce("description", F.lit(""))))


def _feature_stages(categorical: list[str], numeric: list[str]) -> list:
    stages = [
        RegexTokenizer(inputCol="__text", outputCol="__tokens", pattern=r"(?U)\W+", minTokenLength=1),
        HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol="__tf", outputCol="__tfidf", minDocFreq=2),
    ]
    encoded = [f"__{c}_idx" for c in categorical]
    stages.append(StringIndexer(inputCols=categorical, outputCols=encoded, handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=encoded, outputCols=[f"{c}_vec" for c in encoded], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["__tfidf", *[f"{c}_vec" for c in encoded], *numeric], outputCol="features", handleInvalid="keep"))
    return stages


def _fit_best(training: DataFrame, stages: list, estimator: Estimator, strengths: list[float], evaluator: Evaluator) -> PipelineModel:
    """The features and, after them, ``estimator`` with the regularisation that does best on held-out issues.

    Texts are turned into features once, and all strengths share the vectors.
    A fit is many short passes over them, so all strengths are fitted at once.
    """
    prepared = Pipeline(stages=stages).fit(training)
    points = prepared.transform(training).select("features", "label").persist()
    search = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=ParamGridBuilder().addGrid(estimator.regParam, strengths).build(),
        evaluator=evaluator,
        trainRatio=0.75,
        parallelism=len(strengths),
        seed=11,
    )
    best = search.fit(points).bestModel
    points.unpersist()
    return PipelineModel(stages=[*prepared.stages, best])


def known_priorities(tables: Tables) -> DataFrame:
    return tables["issueconstant"].where(F.col("kind") == F.lit("priority")).select(F.col("id").alias("__priority_id"))


def priority_training_split(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Issues whose priority is a known priority id, and issues with none or an unknown one."""
    issues = _text(tables["issue"]).withColumn("project_key", F.col("project").cast("string"))
    known = known_priorities(tables)
    labelled = issues.join(known, F.col("priority") == F.col("__priority_id"), "left_semi")
    unlabelled = issues.join(known, F.col("priority") == F.col("__priority_id"), "left_anti")
    return labelled, unlabelled


# Regularisation strengths tried; the one that does best on held-out training
# issues is kept, so text without signal falls back to
# the class prior instead of overfitting.
REGULARISATION = [0.01, 0.1, 1.0, 10.0]


def fit_priority_classifier(labelled: DataFrame) -> PipelineModel:
    stages = _feature_stages(["issuetype", "project_key"], [])
    stages.append(StringIndexer(inputCol="priority", outputCol="label"))
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, family="multinomial")
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    return _fit_best(labelled, stages, classifier, REGULARISATION, evaluator)


def predict_priority(model: PipelineModel, issues: DataFrame) -> DataFrame:
    """``id, predicted_priority, confidence`` for each issue."""
    labels = model.stages[-2].labels
    scored = model.transform(issues)
    label_of = F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("prediction").cast("int") + 1)
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return scored.select("id", label_of.alias("predicted_priority"), confidence.alias("confidence"))


def priority_classifier(tables: Tables) -> DataFrame:
    """Predicted priority ids for issues with no or an unknown priority, trained on the others."""
    labelled, unlabelled = priority_training_split(tables)
    model = fit_priority_classifier(labelled)
    return predict_priority(model, unlabelled)


def early_activity(tables: Tables, days: int = EARLY_DAYS) -> DataFrame:
    """Per issue: comments and change groups within ``days`` after its creation (0 when none); copies of a row count once."""
    issues = tables["issue"].select("id", F.col("created").alias("__issue_created"))
    horizon = F.col("__issue_created") + F.expr(f"INTERVAL {int(days)} DAYS")

    def early(df: DataFrame, key: str, name: str) -> DataFrame:
        joined = df.select(F.col("id").alias("__row"), F.col(key).alias("id"), "created").dropDuplicates(["__row"]).join(issues, "id")
        return joined.where(F.col("created").between(F.col("__issue_created"), horizon)).groupBy("id").agg(F.count(F.lit(1)).cast("double").alias(name))

    out = issues.select("id")
    for part in (early(tables["issueaction"], "issueid", "early_comments"), early(tables["changegroup"], "issueid", "early_changes")):
        out = out.join(part, "id", "left")
    return out.fillna(0.0, ["early_comments", "early_changes"])


def resolution_features(tables: Tables) -> DataFrame:
    issues = _text(tables["issue"]).withColumn("project_key", F.col("project").cast("string"))
    issues = issues.withColumn("priority_key", F.coalesce(F.col("priority"), F.lit("none")))
    hours = F.timestamp_diff("MICROSECOND", F.col("created"), F.col("resolutiondate")).cast("double") / F.lit(3.6e9)
    return issues.join(early_activity(tables), "id", "left").withColumn("hours", hours)


def fit_resolution_model(resolved: DataFrame) -> PipelineModel:
    """A regularised linear model of log hours; the strength is chosen on held-out issues.

    Issues that were resolved before they were created have no duration to
    learn from and are left out.
    """
    stages = _feature_stages(["issuetype", "priority_key", "project_key"], ["early_comments", "early_changes"])
    regression = LinearRegression(featuresCol="features", labelCol="label", maxIter=50, elasticNetParam=0.0)
    training = resolved.where(F.col("hours") >= 0).withColumn("label", F.log1p("hours"))
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    return _fit_best(training, stages, regression, [*REGULARISATION, 100.0], evaluator)


def resolution_time_regression(tables: Tables) -> DataFrame:
    """Predicted hours to resolution for open issues, trained on resolved ones."""
    features = resolution_features(tables)
    resolved = features.where(F.col("resolution").isNotNull() & F.col("resolutiondate").isNotNull())
    open_issues = features.where(F.col("resolution").isNull())
    model = fit_resolution_model(resolved)
    scored = model.transform(open_issues)
    return scored.select("id", F.expm1(F.greatest(F.col("prediction"), F.lit(0.0))).alias("predicted_hours"))
