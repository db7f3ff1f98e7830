-- Rows of every HTML table on every fetched page (DuckDB dialect; pages without nested tables).
WITH page_tables AS (
  SELECT page_id, unnest(t) AS tbl, unnest(generate_series(0, len(t) - 1)) AS table_idx
  FROM (SELECT page_id, regexp_extract_all(html, '(?s)<table\b.*?</table>') AS t FROM meter_pages)),
table_rows AS (
  SELECT page_id, table_idx, unnest(r) AS tr, unnest(generate_series(0, len(r) - 1)) AS row_idx
  FROM (SELECT page_id, table_idx, regexp_extract_all(tbl, '(?s)<tr\b.*?</tr>') AS r FROM page_tables))
SELECT page_id, CAST(table_idx AS INTEGER) AS table_idx, CAST(row_idx AS INTEGER) AS row_idx,
       list_transform(regexp_extract_all(tr, '(?s)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
         lambda x: trim(replace(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'),
              '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'))) AS cells
FROM table_rows
