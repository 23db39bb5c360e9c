-- SKU summary rows ranked by past revenue, highest first.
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
), summary AS (
  SELECT sku_id, sku_name, category, unit_price, SUM(units_sold) AS total_units,
         SUM(revenue) AS total_revenue, avg(units_sold) AS avg_daily_units, MAX(date) AS last_date
  FROM daily GROUP BY sku_id, sku_name, category, unit_price
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, sku_id ASC NULLS LAST,
         sku_name ASC NULLS LAST, category ASC NULLS LAST, unit_price ASC NULLS LAST) AS INTEGER) AS rank,
       sku_id, sku_name, category, unit_price, total_units, total_revenue, avg_daily_units, last_date
FROM summary
