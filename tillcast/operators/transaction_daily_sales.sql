-- Cleaned rows summed per (date, store, SKU, name, category, price) without de-duplication.
WITH clean AS (
  SELECT * FROM store_sales
  WHERE sku_id IS NOT NULL AND units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
)
SELECT date, store_id, sku_id, sku_name, category, unit_price,
       SUM(units_sold) AS units_sold,
       round_even(SUM(revenue) * 100, 0) / 100 AS revenue,
       MAX(promo_flag) AS promo_flag
FROM clean
GROUP BY date, store_id, sku_id, sku_name, category, unit_price
