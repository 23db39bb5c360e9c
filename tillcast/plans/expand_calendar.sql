-- Every catalog SKU paired with each of 90 days from 2025-07-01.
SELECT c.sku_id, CAST(i AS INTEGER) AS day_index, CAST(DATE '2025-07-01' + CAST(i AS INTEGER) AS DATE) AS date
FROM sku_catalog c, range(0, 90) r(i)
