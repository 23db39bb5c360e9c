-- Stored sales rows the ETL can use: a SKU, and units present, not NaN, not negative.
SELECT date, store_id, sku_id, sku_name, category, unit_price, units_sold, revenue, promo_flag
FROM store_sales
WHERE sku_id IS NOT NULL AND units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
