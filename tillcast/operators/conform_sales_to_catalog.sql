-- Stored sales under the catalog's code, name and category; the smallest of several matching codes counts.
WITH products AS (
  SELECT *, translate(trim(sku_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS code
  FROM sku_catalog
), first_codes AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY code ORDER BY sku_id) = 1
)
SELECT s.date, s.store_id, p.sku_id, coalesce(p.sku_name, s.sku_name) AS sku_name,
       coalesce(p.category, s.category) AS category, s.unit_price, s.units_sold, s.revenue, s.promo_flag
FROM store_sales s
JOIN first_codes p
  ON p.code = translate(trim(s.sku_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
