-- SKUs with fewer than 30 raw rows, ranked by SKU id.
WITH counts AS (
  SELECT sku_id, CAST(COUNT(*) AS BIGINT) AS n_rows FROM store_sales
  WHERE sku_id IS NOT NULL GROUP BY sku_id
)
SELECT sku_id, n_rows, CAST(row_number() OVER (ORDER BY sku_id) AS INTEGER) AS rank
FROM counts WHERE n_rows < 30
