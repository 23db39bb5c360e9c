-- Daily features over transaction-summed rows; within a day rows order by store, price, name, category.
WITH clean AS (
  SELECT * FROM store_sales
  WHERE sku_id IS NOT NULL AND units_sold IS NOT NULL AND NOT isnan(units_sold) AND units_sold >= 0
), daily AS (
  SELECT date, store_id, sku_id, sku_name, category, unit_price,
         SUM(units_sold) AS units_sold, round_even(SUM(revenue) * 100, 0) / 100 AS revenue,
         MAX(promo_flag) AS promo_flag
  FROM clean GROUP BY date, store_id, sku_id, sku_name, category, unit_price
)
SELECT date, store_id, sku_id, sku_name, category, unit_price, units_sold, revenue, promo_flag,
       COALESCE(lag(units_sold, 1) OVER w, 0) AS lag_1,
       COALESCE(lag(units_sold, 7) OVER w, 0) AS lag_7,
       avg(units_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll_7_mean,
       COALESCE(stddev_samp(units_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) AS roll_7_std,
       CAST(dayofweek(date) + 1 AS INTEGER) AS dow,
       CAST(weekofyear(date) AS INTEGER) AS weekofyear
FROM daily
WINDOW w AS (PARTITION BY sku_id ORDER BY date ASC NULLS FIRST, store_id ASC NULLS FIRST,
             unit_price ASC NULLS FIRST, sku_name ASC NULLS FIRST, category ASC NULLS FIRST)
