"""The most similar titles by shared directors, genres and countries.

Comparing all titles that share a genre would grow with the square of its size. Instead
every combination of a title's features keeps a short list of titles that have all of
them. Take a title's combinations by falling weight: each partner is at least as similar
as the combination weighs, so the first full list ends the search, and a list that isn't
full names every title with that combination. The work grows with the number of titles,
and no genre is too frequent for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.text import split_tags
from stratus.operators.ranking import top_per_group

FEATURE_COLUMNS = ["directors", "genres", "countries"]
#: So many of a title's weightiest features are combined. Scores always count all features.
COMBINED = 12


def _features() -> Column:
    named = lambda c: F.transform(F.coalesce(split_tags(c), F.array()), lambda tag: F.xxhash64(F.lit(c), tag))
    return F.array_distinct(F.concat(*map(named, FEATURE_COLUMNS)))


def _combinations(features: Column) -> Column:
    """Every non-empty combination of the first features, as its code and total weight."""
    none = F.array(F.struct(F.lit(0).cast("bigint").alias("code"), F.lit(0.0).alias("weight")))
    extend = lambda known, f: F.concat(known, F.transform(known, lambda c: F.struct(
        F.xxhash64(c["code"], f["code"]).alias("code"), (c["weight"] + f["weight"]).alias("weight"))))
    found = F.aggregate(F.slice(features, 1, COMBINED), none, extend)
    return F.slice(found, 2, F.size(found))


def similar_titles(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles most like each title: ``movie_id, rank, similar_id, score``.

    A shared feature adds the logarithm of how rare it is among the titles. A title's
    features are those of all its rows; titles that share none are never listed. Each score
    is exact. A better partner can be missed only where one of the two has more than
    ``COMBINED`` features that other titles share, and some of the most common count.
    """
    rows = raw.select("movie_id", F.explode_outer(_features()).alias("code")).distinct()
    total = rows.agg(F.count_distinct("movie_id").alias("total"))
    shared = rows.where("code IS NOT NULL").groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    weights = shared.crossJoin(F.broadcast(total)).where("n < total").select("code", F.log(F.col("total") / F.col("n")).alias("weight"))
    weighted = rows.join(weights, "code").groupBy("movie_id").agg(F.collect_list(F.struct("weight", "code")).alias("features"))
    titles = weighted.select("movie_id", F.sort_array("features", asc=False).alias("features")).withColumn("set", F.xxhash64("features"))

    # Titles with the same features have the same partners; one more than needed, as a title isn't its own partner.
    members = top_per_group(titles, "set", [F.col("movie_id")], k + 1)
    having = members.select("movie_id", F.explode(_combinations(F.col("features")).code).alias("code"))
    holders = having.groupBy("code").agg(F.count(F.lit(1)).alias("titles")).where("titles > 1")

    # Most combinations are never looked up, so the search is settled by numbers alone, before any title is listed.
    sets = titles.select("set", "features").distinct()
    asked = sets.select("set", F.inline(_combinations(F.col("features")))).join(holders, "code")
    heavier = Window.partitionBy("set").orderBy(F.desc("weight"), "code").rowsBetween(Window.unboundedPreceding, -1)
    asked = asked.withColumn("done", F.coalesce(F.max(F.col("titles") > k).over(heavier), F.lit(False))).where("NOT done").select("set", "code")
    listed = top_per_group(having.join(asked.select("code").distinct(), "code", "left_semi"), "code", [F.col("movie_id")], k + 1)
    partners = asked.join(listed, "code").select("set", F.col("movie_id").alias("similar_id")).distinct()
    other = titles.select(F.col("movie_id").alias("similar_id"), F.col("features.code").alias("others"))
    score = F.aggregate("features", F.lit(0.0), lambda sum_, f: sum_ + F.when(F.array_contains("others", f["code"]), f["weight"]).otherwise(0.0))
    scored = partners.join(other, "similar_id").join(sets, "set").select("set", "similar_id", score.alias("score"))
    best = top_per_group(scored, "set", [F.desc("score"), F.col("similar_id")], k + 1)
    found = best.groupBy("set").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("negative"), "similar_id"))).alias("best"))

    others = F.slice(F.filter("best", lambda b: b["similar_id"] != F.col("movie_id")), 1, k)
    listed = titles.join(found, "set").select("movie_id", F.posexplode(others).alias("place", "other"))
    return listed.select("movie_id", (F.col("place") + 1).alias("rank"), "other.similar_id", (-F.col("other.negative")).alias("score"))
