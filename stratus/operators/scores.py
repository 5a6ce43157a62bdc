"""Predicting the scores of unrated titles from their other columns.

A ridge regression over the title's tags (genres, countries, directors), its year and
the logarithms of its two counts. Tags are hashed into a vector of fixed length, so new
tags and rare ones need no table, and a missing value is simply absent: it drops no
title. Spark sums the regression's equations across executors.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import split_tags

log = logging.getLogger(__name__)

TAG_COLUMNS = ["genres", "countries", "directors"]
COUNT_COLUMNS = ["rating_count", "collect_count"]
TAG_BUCKETS = 4096
#: The examples are dealt into so many parts by movie id: one is held out to measure the error, one chooses the strength.
PARTS = 5
STRENGTHS = (0.03, 1.0)
LOWEST, HIGHEST = 0.0, 10.0


@dataclass(frozen=True)
class ScoreModel:
    """A fitted regression, with its error on the held-out examples beside that of predicting ``mean`` for each.

    ``regression`` is None where the mean did better, as where the columns say nothing
    about the score; predictions are then the mean. The errors are root mean squares,
    and None without held-out examples.
    """

    regression: PipelineModel | None
    mean: float
    error: float | None
    mean_error: float | None


def _numbers() -> list[str]:
    return [f"{c}_{kind}" for c in COUNT_COLUMNS for kind in ("log", "missing")]


def _named_tags(column: str) -> Column:
    """The column's tags with its name in front, so that equal tags of two columns stay apart."""
    return F.transform(F.coalesce(split_tags(column), F.array()), lambda tag: F.concat(F.lit(f"{column}:"), tag))


def _features(titles: DataFrame) -> DataFrame:
    tags = F.concat(*map(_named_tags, TAG_COLUMNS))
    known = [F.when(F.col(c) >= 0, F.log1p(F.col(c).cast("double"))) for c in COUNT_COLUMNS]
    numbers = {f"{c}_log": F.coalesce(n, F.lit(0.0)) for c, n in zip(COUNT_COLUMNS, known)}
    missing = {f"{c}_missing": n.isNull().cast("double") for c, n in zip(COUNT_COLUMNS, known)}
    decade = F.concat(F.lit("decade:"), F.floor(F.col("year") / 10).cast("string"))
    return titles.withColumns({"tags": F.array_compact(F.array_append(tags, decade)), **numbers, **missing})


def _error(rows: DataFrame, predicted: Column) -> float | None:
    return rows.agg(F.sqrt(F.avg((predicted - F.col("rating_score")) ** 2))).first()[0]


def _bounded(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(LOWEST)), F.lit(HIGHEST))


def _fit(rows: DataFrame, strength: float) -> PipelineModel:
    return Pipeline(stages=[
        HashingTF(numFeatures=TAG_BUCKETS, inputCol="tags", outputCol="tag_vector", binary=True),
        VectorAssembler(inputCols=["tag_vector", *_numbers()], outputCol="features"),
        LinearRegression(labelCol="rating_score", regParam=strength, solver="l-bfgs", maxIter=50, standardization=False),
    ]).fit(rows)


def fit_scores(examples: DataFrame, strengths: Sequence[float] = STRENGTHS) -> ScoreModel:
    """Learn ``rating_score`` from catalogue rows that have one.

    One fifth of the examples, by movie id, is held out and only measures the error of
    the result. Another fifth chooses the regression's strength, or the plain mean if no
    strength does better; the choice is then trained again on all but the held-out ones.
    """
    part = F.pmod(F.xxhash64("movie_id"), F.lit(PARTS))
    rows = _features(examples).withColumn("part", part).select("rating_score", "tags", *_numbers(), "part")
    train, held_out, choice = rows.where("part > 0"), rows.where("part = 0"), rows.where("part = 1")
    mean = train.agg(F.avg("rating_score")).first()[0]
    if mean is None:
        # So few examples that all were held out: their mean is still better than none.
        return ScoreModel(None, examples.agg(F.avg("rating_score")).first()[0] or 0.0, None, None)
    predicted = _bounded(F.col("prediction"))
    first_mean = rows.where("part > 1").agg(F.avg("rating_score")).first()[0]
    best, regression = (_error(choice, F.lit(first_mean)) if first_mean is not None else None), None
    if best is not None:
        errors = {s: _error(_fit(rows.where("part > 1"), s).transform(choice), predicted) for s in strengths}
        strength = min(errors, key=errors.get)
        regression = _fit(train, strength) if errors[strength] < best else None
    mean_error = _error(held_out, F.lit(mean))
    error = _error(regression.transform(held_out), predicted) if regression else mean_error
    log.info("held-out error %s, that of the mean score %s", error, mean_error)
    return ScoreModel(regression, mean, error, mean_error)


def predict_scores(titles: DataFrame, model: ScoreModel) -> DataFrame:
    """``movie_id, predicted_score`` for every row of ``titles``, between 0 and 10."""
    if model.regression is None:
        return titles.select("movie_id", _bounded(F.lit(float(model.mean))).alias("predicted_score"))
    scored = model.regression.transform(_features(titles))
    return scored.select("movie_id", _bounded(F.col("prediction")).alias("predicted_score"))
