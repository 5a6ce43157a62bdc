"""Questions about the film catalogue, each over the ``movie_catalog`` table of a source folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.numeric import bucket, ratio_half_up
from stratus.operators import catalog as cat
from stratus.operators import keywords, scores, search, similar
from stratus.operators.ranking import above_group_mean, top_n, top_per_group
from stratus.operators.tags import explode_tags, group_stats, tag_pairs
from stratus.session import run_dir
from stratus.sources.tables import read_table

log = logging.getLogger(__name__)

CATALOG_TABLE = "movie_catalog"
TOP_RATED_VOTES = 50_000
GENRE_BEST_VOTES = 10_000
CLASSIC_VOTES = 100_000


def raw_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CATALOG_TABLE)


def typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return cat.type_catalog(raw_catalog(spark, source_dir))


def typed_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw catalogue with year, score and the two counts parsed leniently."""
    return typed(spark, source_dir)


def catalog_preview(spark: SparkSession, source_dir: str, rows: int = 5, width: int = 30) -> DataFrame:
    """A first look at the typed catalogue: its schema in the log, and a few rows with long text shortened."""
    table = typed(spark, source_dir)
    log.info("catalogue columns: %s", table.schema.simpleString())
    short = lambda c: F.when(F.length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(F.col(c))
    return table.limit(rows).select(*(short(c).alias(c) if kind == "string" else c for c, kind in table.dtypes))


def missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of missing values per typed column, before cleaning."""
    return cat.missing_profile(typed(spark, source_dir))


def valid_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mean score of rated rows over all rows: the value imputation fills in."""
    return cat.valid_mean(typed(spark, source_dir))


def cleaned_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a year in 1920-2025, unrated scores imputed into ``rating_filled``, text defaults filled."""
    return cat.clean_catalog(typed(spark, source_dir))


def rated_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned rows whose original score is above 0."""
    return cat.rated_catalog(typed(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, kept, dropped and rated row counts."""
    return cat.cleaning_audit(typed(spark, source_dir))


def catalog_rejects_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows the year filter drops, with the reason (not yet written anywhere)."""
    return cat.catalog_rejects(raw_catalog(spark, source_dir))


def numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of the cleaned numeric columns."""
    return cat.numeric_summary(cleaned_catalog(spark, source_dir))


def catalog_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per movie id: the latest crawl."""
    return cat.latest_crawl(typed(spark, source_dir))


def with_decade(df: DataFrame) -> DataFrame:
    return df.withColumn("decade", bucket("year", 10))


def exploded(rated: DataFrame) -> DataFrame:
    return explode_tags(rated, "genres", "genre").select(
        "movie_id", "title", "year", "rating_score", "rating_count", "genre"
    )


def exploded_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per rated title and genre tag."""
    return exploded(rated_catalog(spark, source_dir))


def genre_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated titles and mean score per genre."""
    return group_stats(exploded_genres(spark, source_dir), "genre")


def top_genres_of(stats: DataFrame, n: int = 15) -> DataFrame:
    return top_n(stats, [F.col("cnt").desc(), F.col("genre").asc()], n)


def top_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen genres with the most rated titles."""
    return top_genres_of(genre_stats(spark, source_dir))


def country_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated titles and mean score per production country."""
    rated = rated_catalog(spark, source_dir)
    return group_stats(explode_tags(rated, "countries", "country"), "country")


def director_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated films, mean score and total votes per director."""
    rated = explode_tags(rated_catalog(spark, source_dir), "directors", "director")
    return rated.groupBy("director").agg(
        F.count(F.lit(1)).alias("films"),
        F.round(F.avg("rating_score"), 2).alias("avg_rating"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def genre_decade_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated titles and mean score per genre and decade."""
    return group_stats(with_decade(exploded_genres(spark, source_dir)), ["genre", "decade"])


def genre_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often two genres share a rated title."""
    return tag_pairs(rated_catalog(spark, source_dir), "genres")


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of scores among rated titles, with each score's share."""
    rated = rated_catalog(spark, source_dir)
    hist = rated.groupBy("rating_score").agg(F.count(F.lit(1)).alias("cnt"))
    total = rated.agg(F.count(F.lit(1)).alias("_total"))
    # The total is a single row, so broadcasting it is safe at any scale.
    return hist.crossJoin(F.broadcast(total)).select(
        "rating_score", "cnt", ratio_half_up(F.col("cnt"), F.col("_total"), 4).alias("share")
    )


def top_rated_of(rated: DataFrame, n: int = 10) -> DataFrame:
    candidates = cat.min_support(rated, "rating_count", TOP_RATED_VOTES).select(
        "movie_id", "title", "year", "rating_score", "rating_count"
    )
    order = [F.col("rating_score").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()]
    return top_n(candidates, order, n)


def top_rated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-scored titles with at least 50,000 votes."""
    return top_rated_of(rated_catalog(spark, source_dir))


def in_decade_order(per_decade: DataFrame) -> DataFrame:
    """Order a per-decade result. The year filter leaves at most 11 decades, so the
    finished rows are sorted in one task, with no sampling pass for a range
    shuffle; the aggregation feeding it stays parallel."""
    return per_decade.repartition(1).sortWithinPartitions("decade")


def decade_trend_of(rated: DataFrame) -> DataFrame:
    return in_decade_order(group_stats(with_decade(rated), "decade"))


def decade_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated titles and mean score per decade, in decade order."""
    return decade_trend_of(rated_catalog(spark, source_dir))


def decade_mean_of(rated: DataFrame) -> DataFrame:
    per_decade = with_decade(rated).groupBy("decade").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("rating_score").alias("avg_r")
    )
    return in_decade_order(per_decade)


def decade_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded mean score per decade: the baseline of the decade join."""
    return decade_mean_of(rated_catalog(spark, source_dir))


def best_per_genre_of(exploded_rows: DataFrame) -> DataFrame:
    candidates = cat.min_support(exploded_rows, "rating_count", GENRE_BEST_VOTES)
    order = [F.col("rating_score").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()]
    return top_per_group(candidates, "genre", order, 1).select(
        "genre", "movie_id", "title", "rating_score", "rating_count"
    )


def best_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-scored title of each genre among titles with at least 10,000 votes."""
    return best_per_genre_of(exploded_genres(spark, source_dir))


def top_genre_winners_of(best: DataFrame, n: int = 15) -> DataFrame:
    return top_n(best, [F.col("rating_score").desc(), F.col("genre").asc()], n)


def top_genre_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen genre winners with the highest scores."""
    return top_genre_winners_of(best_per_genre(spark, source_dir))


def above_decade_mean_of(rated: DataFrame) -> DataFrame:
    # Rated rows all have a year in 1920-2025, so there are at most 11 decades to broadcast.
    beats = above_group_mean(
        with_decade(rated), "decade", "rating_score", "rating_count", CLASSIC_VOTES, bounded_groups=True
    )
    return beats.select(
        "movie_id", "title", "year", "rating_score", F.round("_group_mean", 2).alias("decade_avg")
    )


def above_decade_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles with at least 100,000 votes that score above their decade's mean."""
    return above_decade_mean_of(rated_catalog(spark, source_dir))


def classics_above_decade_of(above: DataFrame, n: int = 10) -> DataFrame:
    return top_n(above, [F.col("rating_score").desc(), F.col("movie_id").asc()], n)


def classics_above_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best of the titles that beat their decade's mean."""
    return classics_above_decade_of(above_decade_mean(spark, source_dir))


def vote_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of votes per decade (rank error about 1/accuracy)."""
    rated = with_decade(rated_catalog(spark, source_dir)).where(F.col("rating_count").isNotNull())
    q = F.percentile_approx("rating_count", [0.5, 0.9], accuracy)
    return rated.groupBy("decade").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "decade", "n", F.col("_q")[0].alias("p50_votes"), F.col("_q")[1].alias("p90_votes")
    )


def distinct_movies_approx(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct movie ids per decade, from a HyperLogLog++ sketch per task."""
    # Cleaning keeps exactly the rows with a year in range; imputation does not change ids.
    cleaned = with_decade(cat.keep_range(typed(spark, source_dir), "year"))
    return cleaned.groupBy("decade").agg(
        F.count(F.lit(1)).alias("cleaned_rows"), F.approx_count_distinct("movie_id", rsd).alias("_ids")
    ).select("decade", "cleaned_rows", F.least("_ids", "cleaned_rows").alias("distinct_ids"))



def genre_share_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each genre's share of the rated titles of its decade: ``genre, decade, cnt, titles, share``.

    ``cnt`` counts the genre's rows in the decade (a title repeating a tag
    counts each time), ``titles`` the decade's rated rows, and ``share`` is
    ``cnt / titles`` rounded half up to 4 decimals. Shares within a decade can
    sum above 1, as a title carries several genres.
    """
    rated = with_decade(rated_catalog(spark, source_dir))
    per_genre = genre_decade_counts(rated)
    # Rated rows all have a year in 1920-2025: at most 11 decade totals to broadcast.
    totals = rated.groupBy("decade").agg(F.count(F.lit(1)).alias("titles"))
    joined = per_genre.join(F.broadcast(totals), "decade")
    return joined.select(
        "genre", "decade", "cnt", "titles", ratio_half_up(F.col("cnt"), F.col("titles"), 4).alias("share")
    )


def genre_decade_counts(rated_with_decade: DataFrame) -> DataFrame:
    exploded_rows = explode_tags(rated_with_decade, "genres", "genre")
    return exploded_rows.groupBy("genre", "decade").agg(F.count(F.lit(1)).alias("cnt"))


def fit_title_scores(titles: DataFrame) -> scores.ScoreModel:
    """Learn scores from the rated ones among the titles."""
    return scores.fit_scores(cat.keep_rated(titles))


def score_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A predicted score for every unrated title, learned from the rated ones.

    The error on held-out titles, and that of predicting their mean, goes to the log.
    """
    titles = cat.keep_range(catalog_dedup(spark, source_dir), "year")
    unrated = titles.where(F.col("rating_score").isNull() | (F.col("rating_score") == 0))
    return scores.predict_scores(unrated, fit_title_scores(titles))


def genre_keywords(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """What the summaries of each genre talk about: its most characteristic two-character terms."""
    return keywords.tag_keywords(raw_catalog(spark, source_dir), k)


def similar_titles(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """What to watch next: the titles most like each title in directors, genres and countries."""
    return similar.similar_titles(raw_catalog(spark, source_dir), k)


def catalog_search_job(spark: SparkSession, source_dir: str, queries: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Index the catalogue's titles and summaries, then return the best matches of each query.

    ``queries`` has a column ``query``; by default the most voted titles are looked up.
    Later searches can use the stored index through ``search.search``.
    """
    if queries is None:
        voted = rated_catalog(spark, source_dir).where(F.col("rating_count") >= CLASSIC_VOTES)
        queries = voted.select(F.col("title").alias("query"))
    index = run_dir(spark, "search_index")
    search.build_index(raw_catalog(spark, source_dir), index)
    log.info("search index stored in %s", index)
    return search.search(spark, index, queries, k)
