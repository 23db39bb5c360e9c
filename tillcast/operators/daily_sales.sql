-- De-duplicated sales grouped by (date, store, SKU, name, category, price).
WITH clean AS (
  SELECT * FROM store_sales
  WHERE sku_id IS NOT NULL AND units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY date, store_id, sku_id
    ORDER BY units_sold DESC, revenue DESC NULLS LAST, sku_name ASC NULLS FIRST,
             category ASC NULLS FIRST, unit_price ASC NULLS FIRST, promo_flag ASC NULLS FIRST) AS rn
  FROM clean
)
SELECT date, store_id, sku_id, sku_name, category, unit_price,
       SUM(units_sold) AS units_sold, SUM(revenue) AS revenue, MAX(promo_flag) AS promo_flag
FROM ranked WHERE rn = 1
GROUP BY date, store_id, sku_id, sku_name, category, unit_price
