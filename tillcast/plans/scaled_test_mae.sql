-- Stored model's one-step z-space MAE on the pooled test windows.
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
), scaled AS (
  SELECT s.sku_id, s.pos, (s.units_sold - c.mu) / c.sigma AS z
  FROM series s JOIN scalers c USING (sku_id)
), windows AS (
  SELECT sku_id, pos - 14 AS pos,
         list(z) OVER (PARTITION BY sku_id ORDER BY pos ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS x,
         z AS y, pos AS p
  FROM scaled
), win AS (
  SELECT sku_id, CAST(pos AS INTEGER) AS pos, x, y,
         row_number() OVER (ORDER BY sku_id, pos) AS seq,
         count(*) OVER () AS total
  FROM windows WHERE p > 14
), split AS (
  SELECT *, seq <= floor(0.8 * total) AS is_train FROM win
), model AS (
  SELECT model_id, weights, bias FROM forecast_models
  WHERE backend = 'linear' AND window_size = 14
  ORDER BY trained_at DESC, model_id DESC LIMIT 1
)
SELECT CAST(count(*) AS BIGINT) AS test_windows,
       coalesce(round_even(avg(abs(y - yhat)) * 10000, 0) / 10000, 0.0) AS scaled_test_mae
FROM (SELECT s.y, m.bias + list_sum(list_transform(list_zip(m.weights, s.x), lambda t: t[1] * t[2])) AS yhat
      FROM split s CROSS JOIN model m WHERE NOT s.is_train)
