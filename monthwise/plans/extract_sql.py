"""Reference SQL (DuckDB dialect) stating what each extract job returns.

They run over the input tables registered as views under their own names and are used to
test the Spark jobs.
"""

_TOKENS = (
    "'', 'NULL', 'null', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', "
    "'#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)


def _missing(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _strip(c: str) -> str:
    return rf"regexp_replace({c}, '^[\s\pZ\x{{85}}]+|[\s\pZ\x{{85}}]+$', '', 'g')"


def _number(c: str) -> str:
    s = _strip(_missing(c))
    return rf"(CASE WHEN regexp_full_match({s}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN {s} END)"


def _month_name(c: str) -> str:
    s = _strip(_missing(c))
    return f"(upper(substr({s}, 1, 1)) || lower(substr({s}, 2)))"


def _month(c: str) -> str:
    return (
        f"CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], "
        f"{_month_name(c)}) AS INT)"
    )


def _year(c: str) -> str:
    v = f"TRY_CAST({_number(c)} AS DECIMAL(38,10))"
    return f"(CASE WHEN {v} = floor({v}) AND {v} BETWEEN 1 AND 9999 THEN CAST({v} AS INT) END)"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}) OR {_strip(c)} = '')"


MONTH_NUMBER_SQL = f"""
SELECT source_file, file_time, line_no, {_month_name('month')} AS month_name,
       CASE WHEN {_month('month')} > 0 THEN {_month('month')} END AS month
FROM sales_extract
"""

YEAR_CAST_SQL = f"""
SELECT source_file, file_time, line_no, {_year('year')} AS year, {_year('year')} IS NOT NULL AS year_valid
FROM sales_extract
"""

NUMERIC_COERCE_SQL = f"""
SELECT source_file, file_time, line_no, TRY_CAST({_number('sales')} AS DECIMAL(18,2)) AS sales,
       coalesce({_number('sales')} IS NOT NULL AND TRY_CAST({_number('sales')} AS DECIMAL(18,2)) IS NULL, FALSE)
         AS out_of_range
FROM sales_extract
"""

PERIOD_DATE_SQL = f"""
SELECT source_file, file_time, line_no,
       CASE WHEN {_year('year')} IS NOT NULL AND {_month('month')} > 0
            THEN make_date({_year('year')}, {_month('month')}, 1) END AS sales_date
FROM sales_extract
"""

CANONICAL_PROJECT_SQL = f"""
SELECT source_file, file_time, line_no, year, month AS month_name, naics_code,
       {_strip('kind_of_business')} AS kind_of_business, sales
FROM sales_extract
"""

MONTH_DOMAIN_CHECK_SQL = f"""
SELECT DISTINCT {_month_name('month')} AS month_value FROM sales_extract
WHERE coalesce({_month('month')}, 0) = 0
"""

BLANK_LABEL_CHECK_SQL = f"""
SELECT DISTINCT source_file, file_time, line_no, kind_of_business FROM sales_extract
WHERE {_blank('kind_of_business')}
"""

REQUIRED_COLUMNS_CHECK_SQL = """
SELECT name AS missing_column
FROM (VALUES ('year'), ('month'), ('naics_code'), ('kind_of_business'), ('sales')) AS r(name)
WHERE name NOT IN (SELECT column_name FROM (DESCRIBE sales_extract))
ORDER BY name
"""

_TYPED = f"""
lines AS (SELECT DISTINCT ON (source_file, file_time, line_no) * FROM sales_extract),
typed AS (
  SELECT source_file, file_time, line_no,
         {_year('year')} AS year,
         CASE WHEN {_month('month')} > 0 THEN {_month('month')} END AS month,
         {_missing('naics_code')} AS naics_code,
         {_strip(_missing('kind_of_business'))} AS kind_of_business,
         TRY_CAST({_number('sales')} AS DECIMAL(18,2)) AS sales,
         {_blank('kind_of_business')} AS blank_label,
         coalesce({_number('sales')} IS NOT NULL AND TRY_CAST({_number('sales')} AS DECIMAL(18,2)) IS NULL, FALSE)
           AS out_of_range
  FROM lines),
keyed AS (SELECT *, CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN make_date(year, month, 1) END AS sales_date
          FROM typed),
dups AS (SELECT source_file, file_time, max(n) AS max_n FROM (
           SELECT source_file, file_time, sales_date, naics_code, kind_of_business, count(*) AS n
           FROM keyed GROUP BY ALL) GROUP BY ALL),
audit AS (
  SELECT k.source_file, k.file_time, count(*) AS rows,
         CAST(sum(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sales,
         CASE WHEN bool_or(year IS NULL) THEN 'bad year'
              WHEN bool_or(month IS NULL) THEN 'bad month'
              WHEN bool_or(blank_label) THEN 'blank label'
              WHEN bool_or(out_of_range) THEN 'sales out of range'
              WHEN max(d.max_n) > 1 THEN 'duplicate key' END AS reason
  FROM keyed k JOIN dups d USING (source_file, file_time)
  GROUP BY ALL)"""

EXTRACT_BATCH_AUDIT_SQL = f"""
WITH {_TYPED}
SELECT source_file, file_time, rows, null_sales, reason IS NULL AS accepted, reason FROM audit
"""

PREPARE_LOAD_SQL = f"""
WITH {_TYPED}
SELECT source_file, file_time, sales_date, year, month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
       naics_code, kind_of_business, sales
FROM keyed JOIN audit USING (source_file, file_time) WHERE audit.reason IS NULL
"""

ACCEPTED = f"""{_TYPED},
accepted AS (SELECT k.*, lower(strip_accents(kind_of_business)) AS label
             FROM keyed k JOIN audit USING (source_file, file_time) WHERE audit.reason IS NULL)"""

REVISION_HISTORY_SQL = f"""
WITH {ACCEPTED},
figures AS (SELECT * FROM accepted
            QUALIFY row_number() OVER (PARTITION BY sales_date, naics_code, label, file_time
                                       ORDER BY line_no DESC, source_file DESC) = 1),
changes AS (SELECT * FROM figures
            WINDOW w AS (PARTITION BY sales_date, naics_code, label ORDER BY file_time)
            QUALIFY row_number() OVER w = 1 OR sales IS DISTINCT FROM lag(sales) OVER w)
SELECT sales_date, naics_code, kind_of_business, sales, source_file, file_time AS valid_from,
       lead(file_time) OVER (PARTITION BY sales_date, naics_code, label ORDER BY file_time) AS valid_to
FROM changes
"""

TREND_AS_OF_RELEASE_SQL = f"""
WITH history AS ({REVISION_HISTORY_SQL}),
valid AS (SELECT as_of, lower(strip_accents(kind_of_business)) AS series, h.*
          FROM history h, (VALUES (TIMESTAMPTZ '2026-10-01 00:00:00+00'), (TIMESTAMPTZ '2026-11-01 00:00:00+00')) t(as_of)
          WHERE valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)),
names AS (SELECT as_of, series, min(kind_of_business) AS name FROM valid GROUP BY ALL),
bad AS (SELECT DISTINCT as_of, series FROM valid WHERE sales IS NOT NULL GROUP BY as_of, series, sales_date HAVING count(*) > 1)
SELECT as_of, name AS kind_of_business, sales_date, sales,
       CASE WHEN count(*) OVER w = 12 THEN CAST(sum(sales) OVER w AS DOUBLE) / 12 END AS rolling_12
FROM valid JOIN names USING (as_of, series) ANTI JOIN bad USING (as_of, series)
WHERE sales IS NOT NULL
WINDOW w AS (PARTITION BY as_of, series ORDER BY sales_date ROWS 11 PRECEDING)
"""
