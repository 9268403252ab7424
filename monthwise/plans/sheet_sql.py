"""Reference SQL (DuckDB dialect) stating what each worksheet job returns.

They run over the input tables registered as views under their own names and are used to
test the Spark jobs. The formulation is deliberately plain joins over the cell table.
"""

from monthwise.plans.extract_sql import _number, _strip

_WS_ALL = r"[\s\pZ\x{85}]+"
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"


def _code(value: str, is_numeric: str) -> str:
    d = f"TRY_CAST({value} AS DOUBLE)"
    return f"""(CASE WHEN {value} IS NULL THEN NULL
                WHEN {is_numeric} AND {d} = floor({d}) THEN CAST(CAST({d} AS HUGEINT) AS VARCHAR)
                WHEN {is_numeric} THEN {value}
                ELSE nullif({_strip(value)}, '') END)"""


_LAYOUT = f"""
ys AS (SELECT DISTINCT workbook, sheet, CAST({_strip('sheet')} AS INT) AS year FROM sheet_cells
       WHERE regexp_full_match({_strip('sheet')}, '[0-9]{{4}}')),
yc AS (SELECT c.*, ys.year FROM sheet_cells c JOIN ys USING (workbook, sheet)),
mk AS (SELECT workbook, sheet, row_idx,
              upper(regexp_replace(coalesce(value, ''), '{_WS_ALL}', '', 'g')) AS marker
       FROM yc WHERE col_idx = 1),
starts AS (SELECT workbook, sheet, min(row_idx) AS start_row FROM mk WHERE marker = 'NOTADJUSTED' GROUP BY ALL),
stops AS (SELECT m.workbook, m.sheet, min(m.row_idx) AS stop_row FROM mk m JOIN starts s USING (workbook, sheet)
          WHERE m.marker = 'ADJUSTED(2)' AND m.row_idx > s.start_row GROUP BY ALL),
markers AS (SELECT ys.workbook, ys.sheet, CAST(start_row AS INT) AS start_row, CAST(stop_row AS INT) AS stop_row
            FROM ys LEFT JOIN starts USING (workbook, sheet) LEFT JOIN stops USING (workbook, sheet)),
hdr AS (SELECT workbook, sheet, year, col_idx,
               substr({_strip('value')}, 1, 3) AS abbr,
               {_strip(f"regexp_replace(regexp_replace(substr({_strip('value')}, 4), '^[.]', ''), '[(][^)]*[)]$', '')")} AS y
        FROM yc WHERE row_idx = 4),
months AS (SELECT workbook, sheet, upper(substr(abbr, 1, 1)) || lower(substr(abbr, 2)) AS month,
                  max(col_idx) AS col_idx
           FROM hdr WHERE list_contains({_MONTHS}, upper(substr(abbr, 1, 1)) || lower(substr(abbr, 2)))
             AND y = lpad(CAST(year AS VARCHAR), 4, '0') GROUP BY ALL),
section AS (SELECT c.workbook, c.sheet, c.row_idx, c.col_idx, c.value, c.is_numeric
            FROM yc c JOIN markers m USING (workbook, sheet)
            WHERE m.stop_row IS NOT NULL AND c.row_idx > m.start_row AND c.row_idx < m.stop_row),
labels AS (SELECT workbook, sheet, row_idx, {_strip('value')} AS kind_of_business FROM section
           WHERE col_idx = 1 AND value IS NOT NULL AND {_strip('value')} <> ''),
codes AS (SELECT workbook, sheet, row_idx, {_code('value', 'is_numeric')} AS naics_code FROM section
          WHERE col_idx = 0),
mlist AS (SELECT unnest({_MONTHS}) AS month),
unpivoted AS (
  SELECT l.workbook, l.sheet, l.row_idx, ml.month, ys.year, codes.naics_code, l.kind_of_business,
         cell.value AS sales_value
  FROM labels l
  JOIN (SELECT DISTINCT workbook, sheet FROM months) hm USING (workbook, sheet)
  JOIN ys USING (workbook, sheet)
  CROSS JOIN mlist ml
  LEFT JOIN codes ON codes.workbook = l.workbook AND codes.sheet = l.sheet AND codes.row_idx = l.row_idx
  LEFT JOIN months mo ON mo.workbook = l.workbook AND mo.sheet = l.sheet AND mo.month = ml.month
  LEFT JOIN section cell ON cell.workbook = l.workbook AND cell.sheet = l.sheet
                        AND cell.row_idx = l.row_idx AND cell.col_idx = mo.col_idx),
shape AS (SELECT workbook, sheet, max(row_idx) AS mr, max(col_idx) AS mc FROM yc GROUP BY ALL),
problems AS (
  SELECT * FROM (
    SELECT m.workbook, m.sheet,
           CASE WHEN s.mr IS NULL OR s.mr + 1 < 7 OR s.mc IS NULL OR s.mc + 1 < 3 THEN 'unexpected structure'
                WHEN NOT EXISTS (SELECT 1 FROM months h WHERE h.workbook = m.workbook AND h.sheet = m.sheet)
                  THEN 'no month header'
                WHEN m.start_row IS NULL THEN 'no start marker'
                WHEN m.stop_row IS NULL THEN 'no stop marker' END AS reason
    FROM markers m LEFT JOIN shape s USING (workbook, sheet)) WHERE reason IS NOT NULL
  UNION ALL
  SELECT workbook, NULL, 'no year sheet' FROM sheet_cells GROUP BY workbook
  HAVING count(*) FILTER (WHERE regexp_full_match({_strip('sheet')}, '[0-9]{{4}}')) = 0),
long AS (SELECT workbook, sheet, year, month, naics_code, kind_of_business,
                TRY_CAST({_number('sales_value')} AS DECIMAL(18,2)) AS sales FROM unpivoted),
rejected AS (
  SELECT workbook FROM problems
  UNION SELECT workbook FROM long GROUP BY workbook, year, month, naics_code, kind_of_business HAVING count(*) > 1),
accepted AS (SELECT * FROM long WHERE workbook NOT IN (SELECT workbook FROM rejected))"""

YEAR_SHEET_FILTER_SQL = f"WITH {_LAYOUT} SELECT workbook, sheet, year FROM ys"

MARKER_NORMALIZE_SQL = f"""
SELECT workbook, sheet, row_idx, upper(regexp_replace(coalesce(value, ''), '{_WS_ALL}', '', 'g')) AS marker
FROM sheet_cells WHERE col_idx = 1
"""

CODE_NORMALIZE_SQL = f"""
SELECT workbook, sheet, row_idx, {_code('value', 'is_numeric')} AS naics_code FROM sheet_cells WHERE col_idx = 0
"""

MARKER_LOCATE_SQL = f"WITH {_LAYOUT} SELECT * FROM markers"

SECTION_SLICE_SQL = f"WITH {_LAYOUT} SELECT * FROM section"

MONTH_HEADER_DETECT_SQL = f"WITH {_LAYOUT} SELECT workbook, sheet, month, col_idx FROM months"

LABEL_CLEAN_SQL = f"WITH {_LAYOUT} SELECT * FROM labels"

MONTH_UNPIVOT_SQL = f"WITH {_LAYOUT} SELECT * FROM unpivoted"

SHEET_STRUCTURE_CHECK_SQL = f"WITH {_LAYOUT} SELECT * FROM problems"

SHEET_UNION_SQL = f"""
WITH {_LAYOUT}
SELECT workbook, year, month, naics_code, kind_of_business, sales FROM long
WHERE (workbook, sheet) NOT IN (SELECT (workbook, sheet) FROM problems WHERE sheet IS NOT NULL)
"""

WORKBOOK_TO_LONG_SQL = f"""
WITH {_LAYOUT}
SELECT workbook, year, month, naics_code, kind_of_business, sales FROM accepted
"""

TRANSFORM_STATS_SQL = f"""
WITH {_LAYOUT},
per AS (SELECT workbook, count(*) AS worksheets, min(year) AS earliest_year, max(year) AS latest_year
        FROM ys GROUP BY workbook),
rec AS (SELECT workbook, count(*) AS records,
               CAST(sum(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sales
        FROM accepted GROUP BY workbook)
SELECT per.workbook, per.worksheets, coalesce(rec.records, 0) AS records, coalesce(rec.null_sales, 0) AS null_sales,
       per.earliest_year, per.latest_year
FROM per LEFT JOIN rec USING (workbook)
WHERE per.workbook NOT IN (SELECT workbook FROM rejected)
"""

SKIPPED_SHEET_REPORT_SQL = f"""
SELECT DISTINCT workbook, sheet FROM sheet_cells WHERE NOT regexp_full_match({_strip('sheet')}, '[0-9]{{4}}')
"""

TRANSFORM_QUARANTINE_SQL = f"""
WITH {_LAYOUT},
dups AS (SELECT DISTINCT workbook FROM long GROUP BY workbook, year, month, naics_code, kind_of_business
         HAVING count(*) > 1),
f AS (SELECT workbook, sheet, reason,
             CASE reason WHEN 'no year sheet' THEN 0 WHEN 'duplicate key' THEN 2 ELSE 1 END AS o
      FROM (SELECT * FROM problems UNION ALL SELECT workbook, NULL, 'duplicate key' FROM dups))
SELECT workbook, sheet, reason FROM (
  SELECT *, row_number() OVER (PARTITION BY workbook ORDER BY o, coalesce(sheet, ''), reason) AS rn FROM f)
WHERE rn = 1
"""

OFFICIAL_ADJUSTED_SALES_SQL = f"""
WITH {_LAYOUT},
below AS (SELECT c.* FROM yc c JOIN markers m USING (workbook, sheet) WHERE c.row_idx > m.stop_row),
adjusted AS (
  SELECT l.workbook, l.sheet, l.row_idx, l.year, mo.month, {_code('code.value', 'code.is_numeric')} AS naics_code,
         {_strip('l.value')} AS kind_of_business, TRY_CAST({_number('cell.value')} AS DECIMAL(18,2)) AS adjusted_sales
  FROM below l JOIN months mo USING (workbook, sheet)
  JOIN below cell ON cell.workbook = l.workbook AND cell.sheet = l.sheet AND cell.row_idx = l.row_idx AND cell.col_idx = mo.col_idx
  LEFT JOIN below code ON code.workbook = l.workbook AND code.sheet = l.sheet AND code.row_idx = l.row_idx AND code.col_idx = 0
  WHERE l.col_idx = 1 AND {_strip('l.value')} <> ''),
repeated AS (SELECT workbook FROM adjusted WHERE adjusted_sales IS NOT NULL
             GROUP BY workbook, year, naics_code, kind_of_business HAVING count(DISTINCT (sheet, row_idx)) > 1)
SELECT a.workbook, a.year, a.month, a.naics_code, a.kind_of_business, p.sales, a.adjusted_sales,
       CAST(p.sales AS DOUBLE) / nullif(CAST(a.adjusted_sales AS DOUBLE), 0) AS seasonal_factor
FROM adjusted a LEFT JOIN accepted p ON p.workbook = a.workbook AND p.year = a.year AND p.month = a.month
  AND p.naics_code IS NOT DISTINCT FROM a.naics_code AND p.kind_of_business = a.kind_of_business
WHERE a.adjusted_sales IS NOT NULL AND a.workbook NOT IN (SELECT workbook FROM rejected)
  AND a.workbook NOT IN (SELECT workbook FROM repeated)
"""
