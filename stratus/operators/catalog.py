"""Typing, profiling and cleaning of the film catalogue.

The raw catalogue holds eleven text columns as crawled. Typing parses four of
them leniently; profiling measures missing values on the typed table; cleaning
drops rows without a usable year, imputes unrated scores with the mean of the
rated ones, and fills missing text. The order of these steps matters: the mean
is taken before the year filter, and filling comes before any tag split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.missing import is_missing
from stratus.functions.numeric import ratio_half_up
from stratus.functions.parsing import is_blank_text, parse_double, parse_int, parse_long
from stratus.operators.dedup import winner_per_key

CATALOG_COLUMNS = [
    "movie_id",
    "title",
    "original_title",
    "year",
    "rating_score",
    "rating_count",
    "genres",
    "countries",
    "directors",
    "collect_count",
    "summary",
]
CATALOG_TYPES = {"year": "int", "rating_score": "double", "rating_count": "bigint", "collect_count": "bigint"}
YEAR_RANGE = (1920, 2025)
TEXT_DEFAULTS = {"directors": "unknown", "genres": "unknown", "countries": "unknown", "summary": ""}
SUMMARY_COLUMNS = ["year", "rating_score", "rating_filled", "rating_count", "collect_count"]

_PARSERS = {"int": parse_int, "double": parse_double, "bigint": parse_long, "long": parse_long}


def coerce(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse text columns as numbers; text that is not a number becomes NULL (never an error)."""
    return df.withColumns({name: _PARSERS[dtype](name) for name, dtype in types.items()})


def type_catalog(raw: DataFrame) -> DataFrame:
    """The catalogue with year as int, score as double and the two counts as bigint."""
    return coerce(raw, CATALOG_TYPES).select(*CATALOG_COLUMNS)


def missing_profile(typed: DataFrame, sentinels: Mapping[str, object] | None = None) -> DataFrame:
    """Share of missing values per column, in one pass: ``column_name, missing_ratio``.

    A value is missing when NULL, when a blank string, or when equal to the
    column's sentinel (0 for the score, which means "not rated yet"). Ratios are
    rounded half up to 4 decimals from the exact fraction; NULL for an empty table.
    """
    sentinels = {"rating_score": 0} if sentinels is None else sentinels
    dtypes = dict(typed.dtypes)
    counts = typed.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(is_missing(c, dtypes[c], sentinels.get(c)).cast("bigint")).alias(c) for c in typed.columns],
    )
    long_form = counts.select(
        "_rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in typed.columns])),
    )
    return long_form.select(
        "column_name", ratio_half_up(F.coalesce("missing", F.lit(0)), F.col("_rows"), 4).alias("missing_ratio")
    )


def valid_mean(typed: DataFrame, col: str = "rating_score", digits: int = 2) -> DataFrame:
    """One row: the mean of the values above 0, rounded half to even (0.0 when none), and their count."""
    rated = F.when(F.col(col) > 0, F.col(col))
    return typed.agg(
        F.coalesce(F.bround(F.avg(rated), digits), F.lit(0.0)).alias("mean_rating"),
        F.count(rated).alias("rated_rows"),
    )


def keep_range(df: DataFrame, col: str, lo: int = YEAR_RANGE[0], hi: int = YEAR_RANGE[1]) -> DataFrame:
    """Rows whose ``col`` lies in ``[lo, hi]``; NULL fails."""
    return df.where(F.col(col).between(lo, hi))


def keep_rated(df: DataFrame, col: str = "rating_score") -> DataFrame:
    """Rows whose original score is above 0 (NULL, 0 and negative scores are left out)."""
    return df.where(F.col(col) > 0)


def min_support(df: DataFrame, col: str, at_least: int) -> DataFrame:
    """Rows with ``col >= at_least``; NULL fails."""
    return df.where(F.col(col) >= at_least)


def impute_mean(df: DataFrame, col: str, out: str, mean: DataFrame, sentinel: float = 0) -> DataFrame:
    """Add ``out``: the one-row ``mean`` where ``col`` is NULL or the sentinel, else ``col``.

    ``mean`` is a single-row aggregate, so broadcasting it is always safe and
    keeps the plan lazy (no value is collected to the driver).
    """
    joined = df.crossJoin(F.broadcast(mean.select(F.col("mean_rating").alias("_mean"))))
    filled = F.when(F.col(col).isNull() | (F.col(col) == sentinel), F.col("_mean")).otherwise(F.col(col))
    return joined.withColumn(out, filled).drop("_mean")


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = TEXT_DEFAULTS) -> DataFrame:
    """Replace NULL (only NULL, not blank strings) with a per-column default."""
    return df.fillna(dict(defaults))


def clean_catalog(typed: DataFrame) -> DataFrame:
    """Year filter, mean imputation into ``rating_filled``, then text defaults.

    The mean comes from all typed rows, before the year filter, so rows that
    are dropped still contribute to it.
    """
    kept = keep_range(typed, "year")
    imputed = impute_mean(kept, "rating_score", "rating_filled", valid_mean(typed))
    return fill_defaults(imputed)


def rated_catalog(typed: DataFrame) -> DataFrame:
    """The cleaned rows whose original score is above 0.

    For these rows ``rating_filled`` equals ``rating_score`` (only NULL and 0
    are imputed), so the mean is not needed and the table is read only once.
    """
    rated = keep_rated(keep_range(typed, "year"))
    return fill_defaults(rated.withColumn("rating_filled", F.col("rating_score")))


def cleaning_audit(typed: DataFrame) -> DataFrame:
    """One row of counts: ``raw_rows, kept_rows, dropped_rows, rated_rows``, in one pass."""
    kept = F.col("year").between(*YEAR_RANGE)
    counts = typed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(kept, F.lit(False))).alias("kept_rows"),
        F.count_if(F.coalesce(kept & (F.col("rating_score") > 0), F.lit(False))).alias("rated_rows"),
    )
    return counts.select(
        "raw_rows", "kept_rows", (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"), "rated_rows"
    )


def reject_reason(raw_year: Column, lo: int = YEAR_RANGE[0], hi: int = YEAR_RANGE[1]) -> Column:
    """Why a raw year fails the year filter: 'missing', 'unparsable', 'out_of_range', or NULL when it passes."""
    year = parse_int(raw_year)
    return (
        F.when(is_blank_text(raw_year), F.lit("missing"))
        .when(year.isNull(), F.lit("unparsable"))
        .when(~year.between(lo, hi), F.lit("out_of_range"))
    )


def catalog_rejects(raw: DataFrame) -> DataFrame:
    """The raw rows that cleaning drops, unchanged, each with its ``reason``."""
    with_reason = raw.select(*CATALOG_COLUMNS, reject_reason(F.col("year")).alias("reason"))
    return with_reason.where(F.col("reason").isNotNull())


def numeric_summary(df: DataFrame, cols: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, one row each, in one pass."""
    stats = []
    for c in cols:
        value = F.col(c).cast("double")
        stats += [
            F.count(value).alias(f"{c}__n"),
            F.avg(value).alias(f"{c}__mean"),
            F.stddev_samp(value).alias(f"{c}__std"),
            F.min(value).alias(f"{c}__min"),
            F.max(value).alias(f"{c}__max"),
        ]
    wide = df.agg(*stats)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("stddev"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
        )
        for c in cols
    ]
    return wide.select(F.inline(F.array(*rows)))


def latest_crawl(typed: DataFrame) -> DataFrame:
    """One row per movie id: the crawl with the largest vote count, then collection count."""
    return winner_per_key(typed, "movie_id", ["rating_count", "collect_count"]).select(*typed.columns)
