-- Lag, rolling and calendar features per store and SKU series, frames counting rows.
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
SELECT date, store_id, sku_id, sku_name, category, unit_price, units_sold, revenue, promo_flag,
       COALESCE(lag(units_sold, 1) OVER w, 0) AS lag_1,
       COALESCE(lag(units_sold, 7) OVER w, 0) AS lag_7,
       avg(units_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll_7_mean,
       COALESCE(stddev_samp(units_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) AS roll_7_std,
       CAST(dayofweek(date) + 1 AS INTEGER) AS dow,
       CAST(weekofyear(date) AS INTEGER) AS weekofyear
FROM daily
WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY date ASC NULLS FIRST)
