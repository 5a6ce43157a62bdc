"""Reference SQL (DuckDB dialect) for the image queries, over a view named ``digit_images``."""

READ_EXAMPLES_SQL = """
SELECT DISTINCT image_id, split, pixels, label FROM digit_images
WHERE pixels IS NOT NULL AND len(pixels) = 784
  AND list_bool_and(list_transform(pixels, lambda p: p IS NOT NULL AND p >= 0 AND p <= 255))
  AND label BETWEEN 0 AND 9 AND split IN ('train', 'test')
"""

NORMALIZED_PIXELS_SQL = f"""
SELECT image_id, split, label, list_transform(pixels, lambda p: (p::DOUBLE / 255 - 0.1307) / 0.3081) AS features
FROM ({READ_EXAMPLES_SQL}) e
"""

PIXEL_STATISTICS_SQL = f"""
SELECT count(*)::BIGINT AS values, avg(p / 255) AS mean, stddev_pop(p / 255) AS std
FROM (SELECT unnest(pixels)::DOUBLE AS p FROM ({READ_EXAMPLES_SQL}) e WHERE split = 'train') x
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT split, label, count(*) AS images,
       floor((2 * count(*) * 10000 + sum(count(*)) OVER (PARTITION BY split))
             / (2 * sum(count(*)) OVER (PARTITION BY split))) / 10000.0 AS share
FROM ({READ_EXAMPLES_SQL}) e GROUP BY split, label
"""
