-- Canonical sales rows of every accepted upload.
WITH lines AS (
  SELECT file_id, line_no, line,
         CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM upload_lines
), split AS (
  SELECT file_id, line_no, line, text,
         list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN regexp_full_match(f, '".*"') AND length(f) >= 2
                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM lines
), hdr AS (
  SELECT file_id, list_transform(fields, lambda f: lower(regexp_replace(f, '^\s+|\s+$', '', 'g'))) AS names
  FROM split WHERE line_no = 0
), data AS (
  SELECT s.file_id, s.line_no, s.line, s.fields, len(s.fields) AS nf,
         coalesce(len(h.names), 0) AS nh, coalesce(h.names, []) AS names
  FROM split s LEFT JOIN hdr h USING (file_id) WHERE s.line_no > 0 AND s.text <> ''
), cells AS (
  SELECT *, nf = nh AS fits,
    coalesce(list_position(names, 'date'), 0) > 0 AS has_date,
    coalesce(list_position(names, 'units_sold'), 0) > 0 AS has_units,
    coalesce(list_position(names, 'unit_price'), 0) > 0 AS has_price,
    coalesce(list_position(names, 'promo_flag'), 0) > 0 AS has_promo,
    coalesce(list_position(names, 'sku_id'), 0) > 0 AS has_sku,
    fields[list_position(names, 'date')] AS c_date,
    fields[list_position(names, 'store_id')] AS c_store,
    fields[list_position(names, 'sku_id')] AS c_sku,
    fields[list_position(names, 'sku_name')] AS c_name,
    fields[list_position(names, 'category')] AS c_cat,
    fields[list_position(names, 'unit_price')] AS c_price,
    fields[list_position(names, 'units_sold')] AS c_units,
    fields[list_position(names, 'revenue')] AS c_rev,
    fields[list_position(names, 'promo_flag')] AS c_promo
  FROM data
), flags AS (
  SELECT *,
    NOT fits AS bad_count,
    fits AND has_date AND NOT coalesce(
        regexp_full_match(c_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
        AND try_strptime(substr(c_date, 1, 10), '%Y-%m-%d') IS NOT NULL
        AND (length(c_date) <= 10 OR try_strptime(c_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) AS bad_date,
    fits AND has_units AND NOT coalesce(regexp_full_match(c_units, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS bad_units,
    fits AND has_price AND coalesce(regexp_replace(c_price, '\s', '', 'g'), '') <> ''
        AND NOT coalesce(regexp_full_match(c_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS bad_price,
    fits AND has_promo AND coalesce(regexp_replace(c_promo, '\s', '', 'g'), '') <> ''
        AND NOT coalesce(regexp_full_match(c_promo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS bad_promo,
    fits AND has_sku AND coalesce(c_sku, '') = '' AS blank_sku,
    CASE WHEN fits AND coalesce(regexp_replace(c_sku, '\s', '', 'g'), '') <> '' THEN c_sku END AS sku_text
  FROM cells
), sku_counts AS (
  SELECT file_id, sku_text, count(*) AS sku_lines FROM flags WHERE sku_text IS NOT NULL GROUP BY file_id, sku_text
), per_file AS (
  SELECT file_id, count(*) AS data_lines, count(*) FILTER (WHERE bad_count) AS n_count,
         count(*) FILTER (WHERE bad_date) AS n_date, count(*) FILTER (WHERE bad_units) AS n_units
  FROM flags GROUP BY file_id
), offenders AS (
  SELECT file_id, list(sku_text ORDER BY sku_text) FILTER (WHERE r <= 5) AS offenders
  FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY sku_text) AS r FROM sku_counts WHERE sku_lines < 30)
  GROUP BY file_id
), missing AS (
  SELECT file_id, list_sort(list_filter(['date', 'sku_id', 'units_sold'], lambda c: NOT list_contains(names, c))) AS miss
  FROM hdr
), verdict AS (
  SELECT f.file_id, f.file_name, coalesce(p.data_lines, 0) AS data_lines,
         coalesce(m.miss, ['date', 'sku_id', 'units_sold']) AS miss, o.offenders,
         CASE WHEN NOT lower(f.file_name) LIKE '%.csv' THEN 'not_csv'
              WHEN coalesce(p.n_count, 0) > 0 THEN 'unreadable'
              WHEN coalesce(p.data_lines, 0) = 0 THEN 'empty'
              WHEN len(coalesce(m.miss, ['date', 'sku_id', 'units_sold'])) > 0 THEN 'missing_columns'
              WHEN p.n_date > 0 THEN 'bad_dates'
              WHEN p.n_units > 0 THEN 'bad_units'
              WHEN o.offenders IS NOT NULL THEN 'short_history' END AS reason
  FROM upload_files f LEFT JOIN per_file p USING (file_id) LEFT JOIN missing m USING (file_id)
  LEFT JOIN offenders o USING (file_id)
), norm AS (
  SELECT fl.file_id, CAST(fl.line_no AS INTEGER) AS line_no,
    CAST(try_strptime(substr(c_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
    CASE WHEN coalesce(regexp_replace(c_store, '\s', '', 'g'), '') <> '' THEN c_store ELSE 'STR-UPLOAD-01' END AS store_id,
    CASE WHEN coalesce(regexp_replace(c_sku, '\s', '', 'g'), '') <> '' THEN c_sku END AS sku_id,
    CASE WHEN coalesce(regexp_replace(c_name, '\s', '', 'g'), '') <> '' THEN c_name
         WHEN coalesce(regexp_replace(c_sku, '\s', '', 'g'), '') <> '' THEN c_sku END AS sku_name,
    CASE WHEN coalesce(regexp_replace(c_cat, '\s', '', 'g'), '') <> '' THEN c_cat ELSE 'General' END AS category,
    coalesce(CASE WHEN regexp_full_match(c_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c_price AS DOUBLE) END, 100.0) AS unit_price,
    TRY_CAST(c_units AS DOUBLE) AS units_sold,
    round_even(coalesce(CASE WHEN regexp_full_match(c_rev, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c_rev AS DOUBLE) END,
         TRY_CAST(c_units AS DOUBLE) * coalesce(CASE WHEN regexp_full_match(c_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c_price AS DOUBLE) END, 100.0)) * 100, 0) / 100 AS revenue,
    coalesce(CASE WHEN regexp_full_match(c_promo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(c_promo AS DOUBLE)) AS INTEGER) END, 0) AS promo_flag,
    fl.sku_text
  FROM flags fl
)
SELECT file_id, line_no, date, store_id, sku_id, sku_name, category, unit_price, units_sold, revenue, promo_flag FROM norm
WHERE file_id IN (SELECT file_id FROM verdict WHERE reason IS NULL)
