"""Reference SQL (DuckDB dialect) for the loading and format jobs whose results are fully
determined by their input (ids and load times are not, so jobs adding them have none).
"""

from monthwise.plans.extract_sql import ACCEPTED

LOAD_BATCH_SQL = """
SELECT sales_date, CAST(year AS INT) AS year, CAST(month AS INT) AS month, month_name, naics_code,
       kind_of_business, sales
FROM monthly_retail_sales
"""

STAGE_LOAD_SQL = LOAD_BATCH_SQL

JDBC_ROUNDTRIP_SQL = LOAD_BATCH_SQL

CSV_SINK_SQL = """
SELECT CAST(year AS INT) AS year, month_name AS month, naics_code, kind_of_business, sales
FROM monthly_retail_sales
"""

SQL_QUERY_SQL = """
SELECT sales_date, sales FROM monthly_retail_sales
WHERE kind_of_business = (SELECT kind_of_business FROM analysis_groups WHERE group_name = 'headline'
                          ORDER BY position LIMIT 1)
  AND sales IS NOT NULL
ORDER BY sales_date
"""

ROW_COUNT_RECONCILE_SQL = """
SELECT stage, n AS expected, n AS found, TRUE AS ok
FROM (SELECT count(*) AS n FROM monthly_retail_sales) CROSS JOIN (VALUES ('staging'), ('published')) AS s(stage)
"""

TABLE_INSTALL_SQL = """
SELECT * FROM (VALUES
  ('monthly_retail_sales_staging', 'sales_date', 'date', 1),
  ('monthly_retail_sales_staging', 'year', 'int', 2),
  ('monthly_retail_sales_staging', 'month', 'int', 3),
  ('monthly_retail_sales_staging', 'month_name', 'string', 4),
  ('monthly_retail_sales_staging', 'naics_code', 'string', 5),
  ('monthly_retail_sales_staging', 'kind_of_business', 'string', 6),
  ('monthly_retail_sales_staging', 'sales', 'decimal(18,2)', 7),
  ('monthly_retail_sales', 'sales_id', 'bigint', 1),
  ('monthly_retail_sales', 'sales_date', 'date', 2),
  ('monthly_retail_sales', 'year', 'int', 3),
  ('monthly_retail_sales', 'month', 'int', 4),
  ('monthly_retail_sales', 'month_name', 'string', 5),
  ('monthly_retail_sales', 'naics_code', 'string', 6),
  ('monthly_retail_sales', 'kind_of_business', 'string', 7),
  ('monthly_retail_sales', 'sales', 'decimal(18,2)', 8),
  ('monthly_retail_sales', 'created_at', 'timestamp', 9)
) AS t(table_name, column_name, data_type, position)
"""

POST_LOAD_VALIDATION_SQL = """
SELECT 'load_summary' AS section, count(*) AS total_records, CAST(min(year) AS INT) AS earliest_year,
       CAST(max(year) AS INT) AS latest_year,
       CASE WHEN count(*) > 0 THEN count(DISTINCT lower(strip_accents(kind_of_business))) END AS business_categories,
       CAST(sum(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sales_records,
       CAST(NULL AS INT) AS year, CAST(NULL AS INT) AS month, CAST(NULL AS VARCHAR) AS month_name,
       CAST(NULL AS BIGINT) AS rows_total, CAST(NULL AS BIGINT) AS rows_with_sales,
       CAST(NULL AS BIGINT) AS null_sales_rows
FROM monthly_retail_sales
UNION ALL
SELECT 'latest_year_coverage', NULL, NULL, NULL, NULL, NULL, CAST(year AS INT), CAST(month AS INT), month_name,
       count(*), count(sales), CAST(sum(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM monthly_retail_sales
WHERE year = (SELECT max(year) FROM monthly_retail_sales)
GROUP BY year, month, month_name
"""

REFRESH_CHANGE_LOG_SQL = f"""
WITH {ACCEPTED},
batch AS (SELECT * FROM accepted
          WHERE coalesce(length(naics_code), 0) <= 30 AND length(kind_of_business) <= 255
          QUALIFY row_number() OVER (PARTITION BY sales_date, naics_code, label
                                     ORDER BY file_time DESC, line_no DESC, source_file DESC) = 1),
published AS (SELECT *, lower(strip_accents(kind_of_business)) AS label FROM monthly_retail_sales)
SELECT coalesce(p.sales_date, b.sales_date) AS sales_date, coalesce(p.naics_code, b.naics_code) AS naics_code,
       coalesce(p.kind_of_business, b.kind_of_business) AS kind_of_business,
       CASE WHEN p.label IS NULL THEN 'added' WHEN b.label IS NULL THEN 'removed' ELSE 'revised' END AS change,
       p.sales AS old_sales, b.sales AS new_sales
FROM published p FULL JOIN batch b ON p.sales_date = b.sales_date AND p.label = b.label
  AND coalesce(p.naics_code, '<none>') = coalesce(b.naics_code, '<none>')
WHERE p.label IS NULL OR b.label IS NULL OR p.sales IS DISTINCT FROM b.sales
"""
