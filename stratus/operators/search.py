"""Full-text search over the catalogue with a stored index.

The index holds one row per term and title, sorted by term, and the number of titles of
each term. A search reads the terms of its queries only, adds up their weights per title
and keeps the best titles of each task before they meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.keywords import PAIR
from stratus.operators.ranking import top_per_group

SEARCHED_COLUMNS = ["title", "original_title", "summary"]
#: Letters and digits apart from the characters that are taken in pairs.
WORD = r"([\p{L}\p{Nd}&&[^\x{4E00}-\x{9FFF}]]+)"


def terms(text: Column | str) -> Column:
    """The distinct terms of a text: adjacent Chinese characters in pairs, and other words in lower case."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(1)), F.lower)
    return F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit(PAIR), F.lit(1)), words))


def build_index(raw: DataFrame, path: str) -> None:
    """Index the titles and summaries of all catalogue rows in the new folder ``path``.

    A title is a distinct ``movie_id`` with the terms of all its rows; repeated rows change nothing.
    """
    spark = raw.sparkSession
    found = F.array_distinct(F.concat(*map(terms, SEARCHED_COLUMNS)))
    postings = raw.select("movie_id", F.explode(found).alias("term")).distinct()
    # Sorted by both columns, so that a term which most titles have spreads over several files.
    postings.repartitionByRange("term", "movie_id").sortWithinPartitions("term", "movie_id").write.parquet(f"{path}/postings")
    spark.read.parquet(f"{path}/postings").groupBy("term").agg(F.count(F.lit(1)).alias("titles")).write.parquet(f"{path}/terms")
    raw.select("title", "movie_id").where("title IS NOT NULL").distinct().write.parquet(f"{path}/titles")
    raw.agg(F.count_distinct("movie_id").alias("total")).write.parquet(f"{path}/total")


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best titles of the index for each distinct text in the column ``query``: ``query, rank, movie_id, score``.

    A shared term adds more the rarer it is. Of equal scores, films with exactly the
    query as their title come first, then the smaller id. A null query finds nothing.
    """
    part = lambda name: spark.read.parquet(f"{path}/{name}")
    asked = queries.select("query").where("query IS NOT NULL").distinct()
    known = asked.select("query", F.explode(terms("query")).alias("term")).join(part("terms"), "term").crossJoin(F.broadcast(part("total")))
    weighted = known.select("query", "term", F.log(1 + F.col("total") / F.col("titles")).alias("weight"))
    hits = part("postings").join(weighted, "term").select("query", "movie_id", "weight")
    exact = part("titles").join(asked, F.col("title") == F.col("query")).select("query", "movie_id", F.lit(None).cast("double").alias("weight"))
    # By title alone, so that the best of each query are chosen before the next shuffle.
    together = hits.withColumn("exact", F.lit(0)).unionByName(exact.withColumn("exact", F.lit(1))).repartition("movie_id")
    scored = together.groupBy("query", "movie_id").agg(F.round(F.sum("weight"), 6).alias("score"), F.max("exact").alias("exact"))
    order = [F.desc("score"), F.desc("exact"), F.col("movie_id")]
    return top_per_group(scored.where("score IS NOT NULL"), "query", order, k, rank="rank").select("query", "rank", "movie_id", "score")
