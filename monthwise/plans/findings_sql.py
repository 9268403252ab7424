"""Reference SQL (DuckDB dialect) stating what the jobs of ``findings`` return, by comparing everything."""

from monthwise.plans.analysis_sql import _SERIES, SEASONAL_ADJUSTMENT_SQL, SERIES_YOY_CHANGE_SQL

TOTAL_COMPONENT_CHECK_SQL = """
WITH codes AS (
  SELECT naics_code AS code, split_part(naics_code, '-', 1) AS a, split_part(naics_code, '-', -1) AS b,
         length(split_part(naics_code, '-', 1)) AS n
  FROM (SELECT DISTINCT naics_code FROM monthly_retail_sales)
  WHERE regexp_full_match(naics_code, '[0-9]+')
     OR (regexp_full_match(naics_code, '[0-9]+-[0-9]+') AND length(split_part(naics_code, '-', 1)) = length(split_part(naics_code, '-', 2))
         AND split_part(naics_code, '-', 1) < split_part(naics_code, '-', 2))),
under AS (SELECT x.code AS total, y.* FROM codes x JOIN codes y
          ON x.code <> y.code AND y.n >= x.n AND substr(y.a, 1, x.n) >= x.a AND substr(y.b, 1, x.n) <= x.b),
parts AS (SELECT * FROM under u WHERE NOT EXISTS (
            SELECT 1 FROM under v JOIN under w ON w.total = v.code WHERE v.total = u.total AND w.code = u.code)),
bad AS (SELECT DISTINCT p.total FROM parts p JOIN parts q ON p.total = q.total AND p.code <> q.code
        AND substr(p.a, 1, least(p.n, q.n)) <= substr(q.b, 1, least(p.n, q.n))
        AND substr(q.a, 1, least(p.n, q.n)) <= substr(p.b, 1, least(p.n, q.n))),
figures AS (SELECT naics_code, sales_date, sum(sales) AS sales, count(*) - count(sales) AS missing
            FROM monthly_retail_sales GROUP BY ALL),
added AS (SELECT total AS naics_code, sales_date, sum(sales) AS parts_sales, sum(missing) AS missing
          FROM parts JOIN figures ON code = naics_code WHERE total NOT IN (SELECT total FROM bad) GROUP BY ALL)
SELECT naics_code, sales_date, CAST(f.sales AS DECIMAL(28,2)) AS total_sales, CAST(parts_sales AS DECIMAL(28,2)) AS parts_sales,
       CAST(f.missing + added.missing AS BIGINT) AS missing_figures
FROM figures f JOIN added USING (naics_code, sales_date) WHERE f.sales <> parts_sales
"""

UNUSUAL_MONTHS_SQL = f"""
WITH a AS (SELECT * FROM ({SEASONAL_ADJUSTMENT_SQL}) WHERE adjusted_sales IS NOT NULL),
near AS (SELECT *, list(adjusted_sales) OVER (PARTITION BY kind_of_business ORDER BY sales_date
                                              ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS l FROM a),
usual AS (SELECT *, list_median(l) AS u FROM near),
spread AS (SELECT *, 1.4826 * list_median(list_transform(l, lambda x: abs(x - u))) AS s FROM usual)
SELECT kind_of_business, sales_date, sales, u * seasonal_factor AS usual_sales,
       CASE WHEN s > 0 THEN (adjusted_sales - u) / s ELSE sign(adjusted_sales - u) * CAST('inf' AS DOUBLE) END AS deviations
FROM spread WHERE abs(adjusted_sales - u) > 5 * s AND abs(adjusted_sales - u) > 0.01 * abs(u)
"""

CO_MOVING_SERIES_SQL = f"""
WITH y AS (SELECT kind_of_business AS k, sales_date AS d, yoy_pct AS p FROM ({SERIES_YOY_CHANGE_SQL}) WHERE isfinite(yoy_pct)),
pairs AS (SELECT a.k, b.k AS other, count(*) AS n, CASE WHEN min(a.p) < max(a.p) AND min(b.p) < max(b.p) THEN corr(a.p, b.p) END AS c
          FROM y a JOIN y b ON a.d = b.d AND a.k <> b.k GROUP BY a.k, b.k HAVING count(*) >= 60)
SELECT k AS kind_of_business, CAST(row_number() OVER w AS INT) AS rank, other AS similar_series, c AS correlation, n AS common_dates
FROM pairs WHERE c IS NOT NULL WINDOW w AS (PARTITION BY k ORDER BY c DESC, other) QUALIFY row_number() OVER w <= 5
"""

MISSPELT_LABELS_SQL = f"""
WITH {_SERIES},
facts AS (SELECT k, name, CAST(coalesce(sum(n), 0) AS BIGINT) AS figures, list(sales_date) FILTER (n > 0) AS dates
          FROM names JOIN per USING (k) GROUP BY k, name)
SELECT a.name AS kind_of_business, b.name AS similar_label, CAST(levenshtein(a.k, b.k) AS INT) AS edits,
       a.figures, b.figures AS similar_figures, CAST(coalesce(len(list_intersect(a.dates, b.dates)), 0) AS BIGINT) AS shared_dates
FROM facts a JOIN facts b ON levenshtein(a.k, b.k) BETWEEN 1 AND 2
 AND (a.figures > b.figures OR (a.figures = b.figures AND a.name < b.name))
"""
