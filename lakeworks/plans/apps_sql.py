"""DuckDB SQL for the app-store profile."""

CLEAN_APPS_SQL = """
SELECT app, category, rating,
       try_cast(reviews AS BIGINT) AS reviews,
       try_cast(replace(replace(installs, ',', ''), '+', '') AS BIGINT) AS installs,
       try_cast(replace(price, '$', '') AS DECIMAL(18,2)) AS price,
       content_rating,
       CAST(try_strptime(last_updated, '%B %d, %Y') AS DATE) AS last_updated
FROM (SELECT DISTINCT app, category, rating, reviews, installs, price, content_rating, last_updated FROM app_listings)
WHERE app IS NOT NULL AND category IS NOT NULL AND rating IS NOT NULL AND reviews IS NOT NULL
  AND installs IS NOT NULL AND price IS NOT NULL AND content_rating IS NOT NULL AND last_updated IS NOT NULL
  AND rating <> 'NaN'
"""

APP_TOP_INSTALLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t DESC, app) AS INTEGER) AS rank, app, CAST(t AS BIGINT) AS installs_total
FROM (SELECT app, sum(installs) AS t FROM ({CLEAN_APPS_SQL}) WHERE installs IS NOT NULL GROUP BY app)
ORDER BY rank LIMIT 5
"""

APP_CATEGORY_SHARES_SQL = f"""
SELECT category, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM ({CLEAN_APPS_SQL}) GROUP BY category
"""

APP_DEAREST_SQL = f"""
SELECT app, category, price FROM ({CLEAN_APPS_SQL}) WHERE price IS NOT NULL
ORDER BY price DESC, app ASC, reviews DESC NULLS LAST LIMIT 1
"""

APP_MATURE_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE content_rating = 'Mature 17+') AS n FROM ({CLEAN_APPS_SQL})
"""

APP_TOP_REVIEWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t DESC, app) AS INTEGER) AS rank, app, CAST(t AS BIGINT) AS reviews_total
FROM (SELECT app, sum(reviews) AS t FROM ({CLEAN_APPS_SQL}) WHERE reviews IS NOT NULL GROUP BY app)
ORDER BY rank LIMIT 10
"""

APP_LATEST_UPDATED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY latest DESC, app) AS INTEGER) AS rank, app, latest
FROM (SELECT app, max(last_updated) AS latest FROM ({CLEAN_APPS_SQL}) WHERE last_updated IS NOT NULL GROUP BY app)
ORDER BY rank LIMIT 5
"""

APP_CATEGORY_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE category = 'EDUCATION') AS n FROM ({CLEAN_APPS_SQL})
"""
