-- Catalog cleaning stages as views, for DuckDB statements of the catalog queries:
-- sel (seven columns, main genre, date parts), yr (plus release year), s2 (positive money),
-- med (medians over s2), s5 (after the genre, date and year steps, imputed),
-- q (quartiles over s5) and s6 (without outliers, with class code).
WITH sel AS (
  SELECT film_id, budget, revenue, CASE WHEN NOT isnan(runtime) THEN runtime END AS runtime,
         CASE WHEN NOT isnan(vote_average) THEN vote_average END AS rating,
         CASE WHEN NOT isnan(vote_count) THEN vote_count END AS votes, release_date, genres,
         CASE WHEN json_valid(replace(genres, '''', '"')) AND rtrim(genres) LIKE '%]'
                   AND json_type(json_extract(replace(genres, '''', '"'), '$[0]')) = 'OBJECT'
                   AND json_type(json_extract(replace(genres, '''', '"'), '$[0].name')) = 'VARCHAR'
              THEN json_extract_string(replace(genres, '''', '"'), '$[0].name') ELSE 'Unknown' END AS genre,
         regexp_extract(regexp_replace(release_date, '^\s+|\s+$', '', 'g'),
                        '^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?$', ['y', 'm', 'd']) AS p
  FROM film_catalog
), yr AS (
  SELECT *, CASE WHEN p.y <> '' AND try_cast(p.y AS INT) >= 1 AND
                      try_cast(p.y || '-' || lpad(CASE WHEN p.m = '' THEN '1' ELSE p.m END, 2, '0') || '-' ||
                               lpad(CASE WHEN p.d = '' THEN '1' ELSE p.d END, 2, '0') AS DATE) IS NOT NULL
                 THEN try_cast(p.y AS INT) END AS year
  FROM sel
), s2 AS (SELECT * FROM yr WHERE budget > 0 AND revenue > 0),
med AS (SELECT median(runtime) AS m_runtime, median(rating) AS m_rating, median(votes) AS m_votes FROM s2),
s5 AS (
  SELECT film_id, CAST(budget AS DOUBLE) AS budget, CAST(revenue AS DOUBLE) AS revenue,
         coalesce(runtime, m_runtime) AS runtime, coalesce(rating, m_rating) AS rating,
         coalesce(votes, m_votes) AS votes, CAST(year AS DOUBLE) AS year, genre,
         CAST(revenue AS DOUBLE) / CAST(budget AS DOUBLE) AS roi
  FROM s2, med WHERE genre <> 'Unknown' AND release_date IS NOT NULL AND year IS NOT NULL
), q AS (
  SELECT quantile_cont(roi, 0.25) AS r1, quantile_cont(roi, 0.75) AS r3,
         quantile_cont(budget, 0.25) AS b1, quantile_cont(budget, 0.75) AS b3,
         quantile_cont(revenue, 0.25) AS v1, quantile_cont(revenue, 0.75) AS v3 FROM s5
), s6 AS (
  SELECT s5.*, CASE WHEN roi > 2 THEN 2 WHEN roi >= 1 THEN 0 ELSE 1 END AS label FROM s5, q
  WHERE NOT (roi < r1 - 1.5 * (r3 - r1) OR roi > r3 + 1.5 * (r3 - r1)
          OR budget < b1 - 1.5 * (b3 - b1) OR budget > b3 + 1.5 * (b3 - b1)
          OR revenue < v1 - 1.5 * (v3 - v1) OR revenue > v3 + 1.5 * (v3 - v1))
)
