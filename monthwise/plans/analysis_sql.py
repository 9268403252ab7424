"""Reference SQL (DuckDB dialect) stating what each analysis job returns.

The statements run over the input tables registered as views under their own names. Labels
compare ignoring case and accents as ``lower(strip_accents(label))``. They are independent
formulations used to test the Spark jobs, not code the jobs run.
"""

_KEY = "lower(strip_accents({0}))"


def _key(col: str) -> str:
    return _KEY.format(col)


def _selected(group: str, observed_only: bool = True) -> str:
    cond = "AND s.sales IS NOT NULL" if observed_only else ""
    return f"""
    SELECT g.position, g.kind_of_business AS label, s.sales_date, s.year, s.sales
    FROM monthly_retail_sales s
    JOIN (SELECT DISTINCT position, kind_of_business FROM analysis_groups WHERE group_name = '{group}') g
      ON {_key('s.kind_of_business')} = {_key('g.kind_of_business')}
    WHERE TRUE {cond}"""


def _aligned(group: str) -> str:
    return f"""
    sel AS ({_selected(group)}),
    axis AS (SELECT DISTINCT sales_date FROM sel),
    labels AS (SELECT DISTINCT position, kind_of_business AS label FROM analysis_groups
               WHERE group_name = '{group}'),
    aligned AS (
      SELECT l.position, l.label, a.sales_date, sel.sales
      FROM labels l CROSS JOIN axis a
      LEFT JOIN sel ON sel.position = l.position AND sel.sales_date = a.sales_date)"""


def _ratio(n: str, d: str) -> str:
    return f"""(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL THEN NULL
             WHEN ({d}) <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE)
             WHEN ({n}) > 0 THEN CAST('inf' AS DOUBLE)
             WHEN ({n}) < 0 THEN CAST('-inf' AS DOUBLE) END)"""


SERIES_SELECT_SQL = f"""
SELECT sales_date, sales FROM ({_selected('headline')}) WHERE position = 1 ORDER BY sales_date
"""

SERIES_PREVIEW_SQL = f"""
SELECT sales_date, sales FROM ({_selected('headline')}) WHERE position = 1 ORDER BY sales_date LIMIT 5
"""

ROLLING_TREND_SQL = f"""
WITH obs AS (SELECT sales_date, sales FROM ({_selected('headline')}) WHERE position = 1)
SELECT sales_date, sales,
       CASE WHEN count(sales) OVER w = 12 THEN CAST(sum(sales) OVER w AS DOUBLE) / 12 END AS rolling_12
FROM obs
WINDOW w AS (ORDER BY sales_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
ORDER BY sales_date
"""

MULTI_SERIES_SELECT_SQL = f"""
SELECT sales_date, label AS kind_of_business, sales FROM ({_selected('growth_trio')})
"""

SERIES_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY sales_date, {_key('label')}, label) AS row_no,
       sales_date, label AS kind_of_business, sales
FROM ({_selected('growth_trio')}) ORDER BY row_no
"""

SERIES_ALIGN_SQL = f"""
WITH {_aligned('apparel_pair')}
SELECT label AS kind_of_business, sales_date, sales FROM aligned
"""


def _rolling(n: int) -> str:
    w = f"(PARTITION BY position ORDER BY sales_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(sales) OVER {w} = {n} THEN CAST(sum(sales) OVER {w} AS DOUBLE) / {n} END"


ROLLING_MULTI_WINDOW_SQL = f"""
WITH {_aligned('fuel_food_pair')}
SELECT label AS kind_of_business, sales_date, sales,
       {_rolling(3)} AS rolling_3, {_rolling(6)} AS rolling_6, {_rolling(12)} AS rolling_12
FROM aligned
"""

ROLLING_COMPARISON_SQL = f"""
WITH {_aligned('fuel_food_pair')},
r AS (SELECT position, sales_date, {_rolling(12)} AS r12 FROM aligned)
SELECT sales_date,
       max(CASE WHEN position = 1 THEN r12 END) AS fuel_kiosks_all_districts,
       max(CASE WHEN position = 2 THEN r12 END) AS convenience_stores_all_districts
FROM r GROUP BY sales_date ORDER BY sales_date
"""

PCT_CHANGE_SQL = f"""
WITH {_aligned('apparel_pair')},
p AS (SELECT *, lag(sales) OVER (PARTITION BY position ORDER BY sales_date) AS prev FROM aligned)
SELECT label AS kind_of_business, sales_date, sales, ({_ratio('sales', 'prev')} - 1) * 100 AS pct_change
FROM p
"""

CONTRIBUTION_SHARE_SQL = f"""
WITH {_aligned('apparel_pair')},
t AS (SELECT *, sum(sales) OVER (PARTITION BY sales_date) AS total FROM aligned)
SELECT label AS kind_of_business, sales_date, sales, {_ratio('sales', 'total')} * 100 AS share_pct
FROM t
"""

AVERAGE_CONTRIBUTION_SQL = f"""
WITH {_aligned('apparel_pair')},
t AS (SELECT *, sum(sales) OVER (PARTITION BY sales_date) AS total FROM aligned),
s AS (SELECT label, {_ratio('sales', 'total')} * 100 AS share FROM t)
SELECT label AS kind_of_business, round_even(avg(share), 2) AS avg_share_pct FROM s GROUP BY label
"""

SERIES_CORRELATION_SQL = f"""
WITH {_aligned('apparel_pair')},
pairs AS (SELECT sales_date,
                 CAST(max(CASE WHEN position = 1 THEN sales END) AS DOUBLE) AS a,
                 CAST(max(CASE WHEN position = 2 THEN sales END) AS DOUBLE) AS b
          FROM aligned GROUP BY sales_date),
c AS (SELECT CASE WHEN regr_sxx(b, a) * regr_syy(b, a) > 0
                  THEN regr_sxy(b, a) / sqrt(regr_sxx(b, a) * regr_syy(b, a)) END AS corr FROM pairs)
SELECT (SELECT label FROM labels WHERE position = 1) AS label_a,
       (SELECT label FROM labels WHERE position = 2) AS label_b,
       round_even(corr, 3) AS correlation
FROM c
"""

ANNUAL_TOTALS_SQL = f"""
SELECT CAST(year AS INT) AS year, label AS kind_of_business, sum(sales) AS yearly_sales
FROM ({_selected('growth_trio')}) GROUP BY year, label
"""

ANNUAL_PIVOT_SQL = f"""
WITH t AS (SELECT year, position, sum(sales) AS v FROM ({_selected('growth_trio')}) GROUP BY year, position)
SELECT CAST(year AS INT) AS year,
       max(CASE WHEN position = 1 THEN v END) AS bicycle_shops_all_districts,
       max(CASE WHEN position = 2 THEN v END) AS pet_supply_stores_all_districts,
       max(CASE WHEN position = 3 THEN v END) AS garden_centers_all_districts
FROM t GROUP BY year ORDER BY year
"""

MONTHLY_PIVOT_SQL = f"""
WITH s AS ({_selected('growth_trio')})
SELECT sales_date,
       max(CASE WHEN position = 1 THEN sales END) AS bicycle_shops_all_districts,
       max(CASE WHEN position = 2 THEN sales END) AS pet_supply_stores_all_districts,
       max(CASE WHEN position = 3 THEN sales END) AS garden_centers_all_districts
FROM s GROUP BY sales_date ORDER BY sales_date
"""

_GROWTH = f"""
t AS (SELECT year, position, label, sum(sales) AS v FROM ({_selected('growth_trio')}) GROUP BY ALL),
ends AS (SELECT min(year) AS first, max(year) AS last FROM t),
labels AS (SELECT DISTINCT position, kind_of_business AS label FROM analysis_groups WHERE group_name = 'growth_trio'),
g AS (
  SELECT l.label,
         max(CASE WHEN t.year = ends.first THEN t.v END) AS v_first,
         max(CASE WHEN t.year = ends.last THEN t.v END) AS v_last
  FROM labels l CROSS JOIN ends LEFT JOIN t ON t.position = l.position
  GROUP BY l.label),
growth AS (SELECT label, ({_ratio('v_last', 'v_first')} - 1) * 100 AS growth_pct FROM g)"""

TOTAL_GROWTH_SQL = f"""
WITH {_GROWTH}
SELECT label AS kind_of_business, growth_pct FROM growth
"""

GROWTH_RANKING_SQL = f"""
WITH {_GROWTH}
SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, label) AS INT) AS rank_no,
       label AS kind_of_business, growth_pct
FROM growth ORDER BY rank_no
"""

_SERIES = f"""
per AS (SELECT {_key('kind_of_business')} AS k, sales_date, count(sales) AS n, max(sales) AS sales
        FROM monthly_retail_sales GROUP BY ALL),
names AS (SELECT {_key('kind_of_business')} AS k, min(kind_of_business) AS name
          FROM monthly_retail_sales GROUP BY ALL),
bad AS (SELECT k FROM per GROUP BY k HAVING max(n) > 1)"""

ALL_SERIES_ROLLING_TREND_SQL = f"""
WITH {_SERIES},
kept AS (SELECT * FROM per WHERE n = 1 AND k NOT IN (SELECT k FROM bad))
SELECT names.name AS kind_of_business, sales_date, sales,
       CASE WHEN count(sales) OVER w = 12 THEN CAST(sum(sales) OVER w AS DOUBLE) / 12 END AS rolling_12
FROM kept JOIN names USING (k)
WINDOW w AS (PARTITION BY k ORDER BY sales_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

ALL_SERIES_PCT_CHANGE_SQL = f"""
WITH {_SERIES},
axis AS (SELECT DISTINCT sales_date FROM monthly_retail_sales WHERE sales IS NOT NULL),
series AS (SELECT DISTINCT k FROM per WHERE k NOT IN (SELECT k FROM bad)),
grid AS (SELECT s.k, a.sales_date, p.sales FROM series s CROSS JOIN axis a
         LEFT JOIN per p ON p.k = s.k AND p.sales_date = a.sales_date AND p.n = 1),
l AS (SELECT *, lag(sales) OVER (PARTITION BY k ORDER BY sales_date) AS prev FROM grid)
SELECT names.name AS kind_of_business, sales_date, sales, ({_ratio('sales', 'prev')} - 1) * 100 AS pct_change
FROM l JOIN names USING (k)
"""

ALL_SERIES_ANNUAL_TOTALS_SQL = f"""
WITH names AS (SELECT {_key('kind_of_business')} AS k, min(kind_of_business) AS name
               FROM monthly_retail_sales GROUP BY ALL)
SELECT CAST(year AS INT) AS year, names.name AS kind_of_business, sum(sales) AS yearly_sales
FROM monthly_retail_sales m JOIN names ON names.k = {_key('m.kind_of_business')}
WHERE sales IS NOT NULL GROUP BY year, names.name
"""

ALL_SERIES_GROWTH_RANKING_SQL = f"""
WITH t AS ({ALL_SERIES_ANNUAL_TOTALS_SQL}),
ends AS (SELECT min(year) AS first, max(year) AS last FROM t),
g AS (SELECT kind_of_business,
             max(CASE WHEN year = ends.first THEN yearly_sales END) AS v_first,
             max(CASE WHEN year = ends.last THEN yearly_sales END) AS v_last
      FROM t CROSS JOIN ends GROUP BY kind_of_business),
growth AS (SELECT kind_of_business, ({_ratio('v_last', 'v_first')} - 1) * 100 AS growth_pct FROM g)
SELECT row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, kind_of_business) AS rank_no,
       kind_of_business, growth_pct
FROM growth ORDER BY rank_no
"""

SERIES_CODE_CONFLICTS_SQL = f"""
WITH shape AS (
  SELECT {_key('kind_of_business')} AS k, min(kind_of_business) AS kind_of_business,
         count(DISTINCT naics_code) + max(CASE WHEN naics_code IS NULL THEN 1 ELSE 0 END) AS codes,
         count(DISTINCT kind_of_business) AS spellings
  FROM monthly_retail_sales GROUP BY ALL),
crowd AS (SELECT k, max(n) AS max_rows_per_date FROM (
            SELECT {_key('kind_of_business')} AS k, sales_date, count(sales) AS n
            FROM monthly_retail_sales GROUP BY ALL) GROUP BY k)
SELECT kind_of_business, CAST(codes AS BIGINT) AS codes, CAST(spellings AS BIGINT) AS spellings,
       CAST(max_rows_per_date AS BIGINT) AS max_rows_per_date
FROM shape JOIN crowd USING (k) WHERE codes > 1 OR spellings > 1
"""

REQUIRED_SERIES_CHECK_SQL = f"""
SELECT DISTINCT g.group_name, g.kind_of_business FROM analysis_groups g
WHERE NOT EXISTS (SELECT 1 FROM monthly_retail_sales s
                  WHERE s.sales IS NOT NULL AND {_key('s.kind_of_business')} = {_key('g.kind_of_business')})
"""

LOAD_SUMMARY_SQL = f"""
SELECT count(*) AS total_records, CAST(min(year) AS INT) AS earliest_year, CAST(max(year) AS INT) AS latest_year,
       CASE WHEN count(*) > 0 THEN count(DISTINCT {_key('kind_of_business')}) END AS business_categories,
       CAST(sum(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sales_records
FROM monthly_retail_sales
"""

LATEST_YEAR_COVERAGE_SQL = """
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month, month_name,
       count(*) AS rows_total, count(sales) AS rows_with_sales,
       CAST(sum(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sales_rows
FROM monthly_retail_sales
WHERE year = (SELECT max(year) FROM monthly_retail_sales)
GROUP BY year, month, month_name
ORDER BY month
"""

DUPLICATE_KEY_CHECK_SQL = """
SELECT sales_date, kind_of_business, count(*) AS copies, count(*) - 1 AS surplus
FROM monthly_retail_sales GROUP BY sales_date, kind_of_business HAVING count(*) > 1
"""

CONSTRAINT_CHECK_SQL = f"""
WITH k AS (SELECT count(*) AS n FROM monthly_retail_sales
           GROUP BY sales_date, naics_code, {_key('kind_of_business')})
SELECT 'sales_date_not_null' AS rule, count(*) FILTER (WHERE sales_date IS NULL) AS violations FROM monthly_retail_sales
UNION ALL SELECT 'year_range', count(*) FILTER (WHERE year IS NULL OR year NOT BETWEEN 0 AND 65535) FROM monthly_retail_sales
UNION ALL SELECT 'month_range', count(*) FILTER (WHERE month IS NULL OR month NOT BETWEEN 1 AND 12) FROM monthly_retail_sales
UNION ALL SELECT 'month_name_width', count(*) FILTER (WHERE month_name IS NULL OR length(month_name) > 3)
          FROM monthly_retail_sales
UNION ALL SELECT 'naics_code_width', count(*) FILTER (WHERE length(naics_code) > 30) FROM monthly_retail_sales
UNION ALL SELECT 'label_width', count(*) FILTER (WHERE kind_of_business IS NULL
          OR regexp_replace(kind_of_business, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') = '' OR length(kind_of_business) > 255)
          FROM monthly_retail_sales
UNION ALL SELECT 'sales_range', count(*) FILTER (WHERE abs(sales) >= 10000000000000000) FROM monthly_retail_sales
UNION ALL SELECT 'unique_key', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM k
"""

ALL_SERIES_EXCLUSIONS_SQL = f"""
WITH {_SERIES}
SELECT names.name AS kind_of_business, sales_date, n AS rows_on_date FROM per JOIN names USING (k) WHERE n > 1
"""

SERIES_YOY_CHANGE_SQL = f"""
WITH {_SERIES},
kept AS (SELECT * FROM per WHERE n = 1 AND k NOT IN (SELECT k FROM bad))
SELECT names.name AS kind_of_business, a.sales_date, a.sales, b.sales AS sales_year_ago,
       ({_ratio('a.sales', 'b.sales')} - 1) * 100 AS yoy_pct
FROM kept a JOIN names USING (k)
LEFT JOIN kept b ON b.k = a.k AND year(b.sales_date) = year(a.sales_date) - 1
  AND month(b.sales_date) = month(a.sales_date) AND day(b.sales_date) = day(a.sales_date)
"""

SEASONAL_ADJUSTMENT_SQL = f"""
WITH {_SERIES},
kept AS (SELECT * FROM per WHERE n = 1 AND k NOT IN (SELECT k FROM bad)),
near AS (SELECT a.k, a.sales_date, a.sales, b.sales AS other,
                abs(date_diff('month', a.sales_date, b.sales_date)) AS gap
         FROM kept a JOIN kept b ON b.k = a.k
           AND b.sales_date BETWEEN a.sales_date - INTERVAL 6 MONTH AND a.sales_date + INTERVAL 6 MONTH),
trends AS (SELECT k, sales_date, any_value(sales) AS sales,
                  CASE WHEN count(*) = 13
                       THEN sum(CAST(other AS DOUBLE) * CASE WHEN gap = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
           FROM near GROUP BY k, sales_date),
indices AS (SELECT k, month(sales_date) AS m, avg(CAST(sales AS DOUBLE) / trend) AS i
            FROM trends WHERE trend > 0 GROUP BY ALL),
usable AS (SELECT k, avg(i) AS mean FROM indices GROUP BY k HAVING count(*) = 12 AND min(i) > 0)
SELECT names.name AS kind_of_business, sales_date, sales, trend, i / mean AS seasonal_factor,
       CAST(sales AS DOUBLE) / (i / mean) AS adjusted_sales
FROM trends JOIN names USING (k) LEFT JOIN usable USING (k)
LEFT JOIN indices ON indices.k = usable.k AND indices.m = month(sales_date)
"""

ANNUAL_SHARE_SQL = f"""
WITH t AS ({ALL_SERIES_ANNUAL_TOTALS_SQL}),
total AS (SELECT t.year, t.yearly_sales AS whole FROM t
          WHERE {_key('t.kind_of_business')} = (SELECT {_key('kind_of_business')} FROM analysis_groups
                                                WHERE group_name = 'headline'))
SELECT t.year, kind_of_business, yearly_sales, {_ratio('yearly_sales', 'whole')} * 100 AS share_pct
FROM t LEFT JOIN total USING (year)
"""
