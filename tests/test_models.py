"""Tests for model fitting and scoring in a Spark session already used by other jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from clientbook.operators.models import fit_and_score
from clientbook.sources.folders import materialize_with_metrics
from tests.builders import collect_sorted_rows


def test_model_scores_rows_after_write_with_observed_metrics(spark):
    columns = [
        "id",
        "'train' AS split",
        "int(id % 2) AS label",
        "array(double(id % 2)) AS magnitudes",
        "'a' AS sector",
    ]
    training_df, _ = materialize_with_metrics(
        spark.range(20).selectExpr(*columns), rows=F.count("*")
    )
    scored_df = fit_and_score(training_df, ["id"])
    assert collect_sorted_rows(scored_df.selectExpr("id", "score > 0.5")) == [
        (key, key % 2 == 1) for key in range(20)
    ]
