"""Reference SQL (DuckDB dialect) stating what each catalogue query returns.

The queries run over a view named ``movie_catalog`` and are used by the test
suite as an independent second engine. ``trim(x, ' ')`` is used because
DuckDB's plain ``trim`` also strips U+3000, which Spark's does not.
"""

_STRIP = r"nullif(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_INTEGER = r"'([+-]?[0-9]+)(\.[0-9]*)?'"

TYPED_CATALOG_SQL = f"""
SELECT movie_id, title, original_title,
  CASE WHEN regexp_full_match(y_s, {_DECIMAL}) AND isfinite(try_cast(y_s AS DOUBLE))
       THEN try_cast(trunc(try_cast(y_s AS DOUBLE)) AS INTEGER) END AS year,
  CASE WHEN regexp_full_match(r_s, {_DECIMAL}) AND isfinite(try_cast(r_s AS DOUBLE))
       THEN try_cast(r_s AS DOUBLE) END AS rating_score,
  CASE WHEN regexp_full_match(rc_s, {_INTEGER})
       THEN try_cast(regexp_extract(rc_s, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS rating_count,
  genres, countries, directors,
  CASE WHEN regexp_full_match(cc_s, {_INTEGER})
       THEN try_cast(regexp_extract(cc_s, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS collect_count,
  summary
FROM (SELECT *, {_STRIP.format(c="year")} AS y_s, {_STRIP.format(c="rating_score")} AS r_s,
             {_STRIP.format(c="rating_count")} AS rc_s, {_STRIP.format(c="collect_count")} AS cc_s
      FROM movie_catalog) s
"""

VALID_MEAN_SQL = f"""
SELECT coalesce(round_even(avg(rating_score) FILTER (WHERE rating_score > 0), 2), 0.0) AS mean_rating,
       count(*) FILTER (WHERE rating_score > 0) AS rated_rows
FROM ({TYPED_CATALOG_SQL}) t
"""

CLEANED_CATALOG_SQL = f"""
SELECT movie_id, title, original_title, year, rating_score, rating_count,
       coalesce(genres, 'unknown') AS genres, coalesce(countries, 'unknown') AS countries,
       coalesce(directors, 'unknown') AS directors, collect_count, coalesce(summary, '') AS summary,
       CASE WHEN rating_score IS NULL OR rating_score = 0 THEN (SELECT mean_rating FROM ({VALID_MEAN_SQL}) m)
            ELSE rating_score END AS rating_filled
FROM ({TYPED_CATALOG_SQL}) t
WHERE year BETWEEN 1920 AND 2025
"""

RATED_CATALOG_SQL = f"SELECT * FROM ({CLEANED_CATALOG_SQL}) c WHERE rating_score > 0"

EXPLODED_GENRES_SQL = f"""
SELECT movie_id, title, year, rating_score, rating_count, trim(g, ' ') AS genre
FROM (SELECT *, unnest(string_split(genres, '/')) AS g FROM ({RATED_CATALOG_SQL}) r) x
WHERE trim(g, ' ') <> ''
"""

MISSING_PROFILE_SQL = f"""
WITH t AS ({TYPED_CATALOG_SQL}),
m AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE movie_id IS NULL OR trim(movie_id, ' ') = '') AS movie_id,
    count(*) FILTER (WHERE title IS NULL OR trim(title, ' ') = '') AS title,
    count(*) FILTER (WHERE original_title IS NULL OR trim(original_title, ' ') = '') AS original_title,
    count(*) FILTER (WHERE year IS NULL) AS year,
    count(*) FILTER (WHERE rating_score IS NULL OR rating_score = 0) AS rating_score,
    count(*) FILTER (WHERE rating_count IS NULL) AS rating_count,
    count(*) FILTER (WHERE genres IS NULL OR trim(genres, ' ') = '') AS genres,
    count(*) FILTER (WHERE countries IS NULL OR trim(countries, ' ') = '') AS countries,
    count(*) FILTER (WHERE directors IS NULL OR trim(directors, ' ') = '') AS directors,
    count(*) FILTER (WHERE collect_count IS NULL) AS collect_count,
    count(*) FILTER (WHERE summary IS NULL OR trim(summary, ' ') = '') AS summary
  FROM t)
SELECT column_name, CASE WHEN n > 0 THEN floor((2 * missing * 10000 + n) / (2 * n)) / 10000.0 END AS missing_ratio
FROM (UNPIVOT m ON movie_id, title, original_title, year, rating_score, rating_count, genres, countries,
      directors, collect_count, summary INTO NAME column_name VALUE missing) u
"""

CLEANING_AUDIT_SQL = f"""
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE year BETWEEN 1920 AND 2025) AS kept_rows,
       count(*) - count(*) FILTER (WHERE year BETWEEN 1920 AND 2025) AS dropped_rows,
       count(*) FILTER (WHERE year BETWEEN 1920 AND 2025 AND rating_score > 0) AS rated_rows
FROM ({TYPED_CATALOG_SQL}) t
"""

CATALOG_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT r.*, CASE WHEN {_STRIP.format(c="r.year")} IS NULL THEN 'missing'
                   WHEN t.year IS NULL THEN 'unparsable'
                   WHEN t.year NOT BETWEEN 1920 AND 2025 THEN 'out_of_range' END AS reason
  FROM movie_catalog r POSITIONAL JOIN ({TYPED_CATALOG_SQL}) t) x
WHERE reason IS NOT NULL
"""

NUMERIC_SUMMARY_SQL = f"""
WITH c AS ({CLEANED_CATALOG_SQL})
SELECT 'year' AS column_name, count(year) AS n, avg(year) AS mean, stddev_samp(year) AS stddev,
       min(year)::DOUBLE AS min_value, max(year)::DOUBLE AS max_value FROM c
UNION ALL SELECT 'rating_score', count(rating_score), avg(rating_score), stddev_samp(rating_score),
       min(rating_score), max(rating_score) FROM c
UNION ALL SELECT 'rating_filled', count(rating_filled), avg(rating_filled), stddev_samp(rating_filled),
       min(rating_filled), max(rating_filled) FROM c
UNION ALL SELECT 'rating_count', count(rating_count), avg(rating_count), stddev_samp(rating_count),
       min(rating_count)::DOUBLE, max(rating_count)::DOUBLE FROM c
UNION ALL SELECT 'collect_count', count(collect_count), avg(collect_count), stddev_samp(collect_count),
       min(collect_count)::DOUBLE, max(collect_count)::DOUBLE FROM c
"""

CATALOG_DEDUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id
           ORDER BY rating_count DESC NULLS LAST, collect_count DESC NULLS LAST) AS rn
  FROM ({TYPED_CATALOG_SQL}) t) x
WHERE rn = 1
"""


def _tag_stats(column: str, name: str) -> str:
    return f"""
SELECT trim(g, ' ') AS {name}, count(*) AS cnt, round(avg(rating_score), 2) AS avg_rating
FROM (SELECT rating_score, unnest(string_split({column}, '/')) AS g FROM ({RATED_CATALOG_SQL}) r) x
WHERE trim(g, ' ') <> ''
GROUP BY 1
"""


GENRE_STATS_SQL = _tag_stats("genres", "genre")
COUNTRY_STATS_SQL = _tag_stats("countries", "country")

DIRECTOR_STATS_SQL = f"""
SELECT trim(d, ' ') AS director, count(*) AS films, round(avg(rating_score), 2) AS avg_rating,
       coalesce(sum(rating_count), 0)::BIGINT AS total_votes
FROM (SELECT rating_score, rating_count, unnest(string_split(directors, '/')) AS d FROM ({RATED_CATALOG_SQL}) r) x
WHERE trim(d, ' ') <> ''
GROUP BY 1
"""

GENRE_DECADE_STATS_SQL = f"""
SELECT genre, (year - year % 10)::INTEGER AS decade, count(*) AS cnt, round(avg(rating_score), 2) AS avg_rating
FROM ({EXPLODED_GENRES_SQL}) e GROUP BY 1, 2
"""

GENRE_PAIRS_SQL = f"""
WITH tags AS (
  SELECT DISTINCT row_id, genre FROM (
    SELECT row_number() OVER () AS row_id, * FROM ({RATED_CATALOG_SQL}) r) r,
    LATERAL (SELECT trim(g, ' ') AS genre FROM unnest(string_split(r.genres, '/')) AS u(g)) t
  WHERE genre <> '')
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS cnt
FROM tags a JOIN tags b ON a.row_id = b.row_id AND a.genre < b.genre
GROUP BY 1, 2
"""

RATING_DISTRIBUTION_SQL = f"""
WITH r AS ({RATED_CATALOG_SQL})
SELECT rating_score, count(*) AS cnt,
       floor((2 * count(*) * 10000 + (SELECT count(*) FROM r)) / (2 * (SELECT count(*) FROM r))) / 10000.0 AS share
FROM r GROUP BY rating_score
"""

TOP_GENRES_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, genre) ::INTEGER AS rank, genre, cnt, avg_rating
FROM ({GENRE_STATS_SQL}) g ORDER BY cnt DESC, genre LIMIT 15
"""

TOP_RATED_SQL = f"""
SELECT row_number() OVER (ORDER BY rating_score DESC, rating_count DESC, movie_id)::INTEGER AS rank,
       movie_id, title, year, rating_score, rating_count
FROM ({RATED_CATALOG_SQL}) r WHERE rating_count >= 50000
ORDER BY rating_score DESC, rating_count DESC, movie_id LIMIT 10
"""

DECADE_TREND_SQL = f"""
SELECT (year - year % 10)::INTEGER AS decade, count(*) AS cnt, round(avg(rating_score), 2) AS avg_rating
FROM ({RATED_CATALOG_SQL}) r GROUP BY 1 ORDER BY 1
"""

DECADE_MEAN_SQL = f"""
SELECT (year - year % 10)::INTEGER AS decade, count(*) AS cnt, avg(rating_score) AS avg_r
FROM ({RATED_CATALOG_SQL}) r GROUP BY 1 ORDER BY 1
"""

BEST_PER_GENRE_SQL = f"""
SELECT genre, movie_id, title, rating_score, rating_count FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating_score DESC, rating_count DESC, movie_id) AS rn
  FROM ({EXPLODED_GENRES_SQL}) e WHERE rating_count >= 10000) x
WHERE rn = 1
"""

TOP_GENRE_WINNERS_SQL = f"""
SELECT row_number() OVER (ORDER BY rating_score DESC, genre)::INTEGER AS rank, *
FROM ({BEST_PER_GENRE_SQL}) b ORDER BY rating_score DESC, genre LIMIT 15
"""

ABOVE_DECADE_MEAN_SQL = f"""
SELECT movie_id, title, year, rating_score, round(peers, 2) AS decade_avg
FROM (SELECT *, avg(rating_score) OVER (PARTITION BY year // 10) AS peers FROM ({RATED_CATALOG_SQL}) titles) compared
WHERE rating_score > peers AND rating_count >= 100000
"""

CLASSICS_ABOVE_DECADE_SQL = f"""
SELECT row_number() OVER (ORDER BY rating_score DESC, movie_id)::INTEGER AS rank, *
FROM ({ABOVE_DECADE_MEAN_SQL}) a ORDER BY rating_score DESC, movie_id LIMIT 10
"""

TREND_FROM_CSV_SQL = f"""
SELECT (year - year % 10)::INTEGER AS decade, count(*) AS cnt, round(avg(rating_score), 2) AS avg_r
FROM ({TYPED_CATALOG_SQL}) t
WHERE year BETWEEN 1920 AND 2025 AND rating_score > 0 GROUP BY 1 ORDER BY 1
"""

CLEANED_CATALOG_WRITE_SQL = f"SELECT *, (year - year % 10)::INTEGER AS decade FROM ({CLEANED_CATALOG_SQL}) c"

GENRE_SHARE_BY_DECADE_SQL = f"""
WITH r AS (SELECT *, (year - year % 10)::INTEGER AS decade FROM ({RATED_CATALOG_SQL}) x),
t AS (SELECT decade, count(*) AS titles FROM r GROUP BY decade),
g AS (SELECT trim(tag, ' ') AS genre, decade FROM (SELECT decade, unnest(string_split(genres, '/')) AS tag FROM r) u
      WHERE trim(tag, ' ') <> '')
SELECT genre, g.decade, count(*) AS cnt, any_value(titles) AS titles,
       floor((2 * count(*) * 10000 + any_value(titles)) / (2 * any_value(titles))) / 10000.0 AS share
FROM g JOIN t ON g.decade = t.decade GROUP BY genre, g.decade
"""
