-- Series length of every SKU and whether it can train, and backtest and forecast.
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
), series AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date ASC NULLS FIRST, store_id ASC NULLS FIRST) AS pos,
         count(*) OVER (PARTITION BY sku_id) AS n
  FROM daily
), stats AS (
  SELECT sku_id, count(*) AS n, avg(units_sold) AS mu_raw, stddev_pop(units_sold) AS sd,
         max(date) AS last_date
  FROM daily GROUP BY sku_id
), scalers AS (
  SELECT sku_id, mu_raw AS mu, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS sigma
  FROM stats WHERE n >= 20
)
SELECT sku_id, CAST(n AS BIGINT) AS n_rows, n >= 20 AS trainable, n >= 28 AS forecastable FROM stats
