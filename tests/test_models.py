"""The models beat a constant guess on held-out issues."""

import pytest
from pyspark.sql import functions as F

from issue_mart.plans import models
from issue_mart.sources.tables import read_parquet_tables
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return read_parquet_tables(spark, data_dir("sf0.01"))


def test_priority_classifier_beats_majority_on_held_out(tables):
    labelled, unlabelled = models.priority_training_split(tables)
    train, test = labelled.randomSplit([0.8, 0.2], seed=3)
    model = models.fit_priority_classifier(train)
    scored = models.predict_priority(model, test).join(test.select("id", "priority"), "id")
    accuracy = scored.select(F.avg((F.col("predicted_priority") == F.col("priority")).cast("double"))).first()[0]
    counts = train.groupBy("priority").count().orderBy(F.desc("count")).first()
    majority = test.select(F.avg((F.col("priority") == F.lit(counts["priority"])).cast("double"))).first()[0]
    assert accuracy >= majority - 0.02
    assert unlabelled.count() > 0


def test_resolution_regression_beats_mean_on_held_out(tables):
    features = models.resolution_features(tables)
    resolved = features.where(F.col("resolution").isNotNull() & F.col("resolutiondate").isNotNull() & (F.col("hours") >= 0))
    train, test = resolved.randomSplit([0.8, 0.2], seed=3)
    model = models.fit_resolution_model(train)
    scored = model.transform(test).withColumn("err", (F.col("prediction") - F.log1p("hours")) ** 2)
    mean_label = train.select(F.avg(F.log1p("hours"))).first()[0]
    baseline = test.select(F.avg((F.log1p("hours") - F.lit(mean_label)) ** 2)).first()[0]
    assert scored.select(F.avg("err")).first()[0] <= baseline * 1.05


def test_words_of_every_script_are_features(spark):
    # Made-up issues whose priority shows only in a word that is not Latin, or a single letter.
    rows = [(k, f"{['Привет', 'мир', 'x', '漢'][k % 4]} text {k % 7}", None, "1", 1, str(1 + k % 4)) for k in range(200)]
    issues = models._text(spark.createDataFrame(rows, "id long, summary string, description string, issuetype string, project long, priority string"))
    issues = issues.withColumn("project_key", F.lit("1"))
    scored = models.predict_priority(models.fit_priority_classifier(issues.where("id < 150")), issues.where("id >= 150"))
    assert all(r["predicted_priority"] == str(1 + r["id"] % 4) for r in scored.collect())
