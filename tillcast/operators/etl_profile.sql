-- Run metadata of the ETL: rows after cleaning, feature rows, distinct SKUs, date range.
WITH clean AS (
  SELECT * FROM store_sales
  WHERE sku_id IS NOT NULL AND units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY date, store_id, sku_id
    ORDER BY units_sold DESC, revenue DESC NULLS LAST, sku_name ASC NULLS FIRST,
             category ASC NULLS FIRST, unit_price ASC NULLS FIRST, promo_flag ASC NULLS FIRST) AS rn
  FROM clean
), daily AS (
  SELECT date, store_id, sku_id, sku_name, category, unit_price, units_sold, revenue, promo_flag
  FROM ranked WHERE rn = 1
)
SELECT CAST(COUNT(*) AS BIGINT) AS rows_in, CAST(COUNT(*) AS BIGINT) AS feature_rows,
       CAST(COUNT(DISTINCT sku_id) AS BIGINT) AS skus, MIN(date) AS date_min, MAX(date) AS date_max
FROM daily
