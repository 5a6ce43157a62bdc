"""Terms that mark a group of titles: frequent in its summaries, rare in others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import split_tags
from stratus.operators.ranking import top_per_group

#: Every two adjacent Chinese characters; the look-ahead lets pairs overlap.
PAIR = r"(?=([\x{4E00}-\x{9FFF}]{2}))"


def tag_keywords(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most characteristic character pairs of each genre: ``genre, rank, term, titles, score``.

    ``titles`` counts those of the genre whose summary has the term. The score is their
    share of the genre's titles, times the logarithm of how rare the term is among all
    titles. All counts are of distinct ``movie_id``: a title's rows are first merged into
    one list of its distinct genres and terms, so the large counts that follow are plain
    ones, summed map-side. Rows without a genre or a term are ignored.
    """
    terms = F.array_distinct(F.regexp_extract_all("summary", F.lit(PAIR), F.lit(1)))
    rows = raw.select("movie_id", F.array_distinct(split_tags("genres")).alias("genres"), terms.alias("terms"))
    rows = rows.where((F.size("genres") > 0) & (F.size("terms") > 0))
    # Crawls of one title mostly repeat; the set keeps the few that differ.
    titles = rows.groupBy("movie_id").agg(F.collect_set(F.struct("genres", "terms")).alias("crawls"))
    once = lambda column: F.explode(F.array_distinct(F.flatten(f"crawls.{column}")))
    per_genre = titles.select(once("genres").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("of_genre"))
    per_term = titles.select(once("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("of_term"))
    in_crawl = lambda c: F.flatten(F.transform(c["genres"], lambda g: F.transform(c["terms"], lambda t: F.struct(g.alias("genre"), t.alias("term")))))
    both = F.when(F.size("crawls") == 1, in_crawl(F.col("crawls")[0])).otherwise(F.array_distinct(F.flatten(F.transform("crawls", in_crawl))))
    pairs = titles.select(F.inline(both)).groupBy("genre", "term").agg(F.count(F.lit(1)).alias("titles"))
    total = titles.agg(F.count(F.lit(1)).alias("total"))
    joined = pairs.join(per_genre, "genre").join(per_term, "term").crossJoin(F.broadcast(total))
    score = F.round(F.col("titles") / F.col("of_genre") * F.log(F.col("total") / F.col("of_term")), 6)
    scored = joined.select("genre", "term", "titles", score.alias("score"))
    return top_per_group(scored, "genre", [F.desc("score"), F.asc("term")], k, rank="rank").select("genre", "rank", "term", "titles", "score")
