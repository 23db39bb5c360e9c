-- Chart series: recent actuals then the forecast, meeting at the last actual.
WITH RECURSIVE clean AS (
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
), model AS (
  SELECT model_id, weights, bias FROM forecast_models
  WHERE backend = 'linear' AND window_size = 14
  ORDER BY trained_at DESC, model_id DESC LIMIT 1
), tails AS (
  SELECT s.sku_id,
         list(units_sold ORDER BY pos) FILTER (WHERE pos <= n - 14) AS bt_seed,
         list(units_sold ORDER BY pos) FILTER (WHERE pos > n - 14) AS fc_seed,
         list(date ORDER BY pos) FILTER (WHERE pos > n - 14) AS ho_dates
  FROM series s WHERE n >= 28 AND pos > n - 28 GROUP BY s.sku_id
), params AS (
  SELECT t.*, c.mu, c.sigma, m.weights, m.bias, st.last_date
  FROM tails t JOIN scalers c USING (sku_id) JOIN stats st USING (sku_id) CROSS JOIN model m
), rec(sku_id, kind, step, w, y) AS (
  SELECT sku_id, 'backtest', 0, bt_seed, CAST(NULL AS DOUBLE) FROM params
  UNION ALL
  SELECT sku_id, 'forecast', 0, fc_seed, CAST(NULL AS DOUBLE) FROM params
  UNION ALL
  SELECT r.sku_id, r.kind, r.step + 1,
         list_append(r.w[2:], nxt.y), nxt.y
  FROM rec r JOIN params p USING (sku_id),
  LATERAL (SELECT greatest(p.mu + p.sigma * (p.bias + list_sum(list_transform(list_zip(p.weights, r.w),
                  lambda t: t[1] * ((t[2] - p.mu) / p.sigma)))), 0.0) AS y) nxt
  WHERE r.step < 14
), preds AS (
  SELECT sku_id, kind, step, y FROM rec WHERE step >= 1
), bt AS (
  SELECT p.sku_id, p.step, pa.ho_dates[p.step] AS date, pa.fc_seed[p.step] AS actual, p.y AS predicted
  FROM preds p JOIN params pa USING (sku_id) WHERE p.kind = 'backtest'
), fc AS (
  SELECT p.sku_id, p.step, pa.last_date + CAST(p.step AS INTEGER) AS date,
         round_even(p.y * 100, 0) / 100 AS units
  FROM preds p JOIN params pa USING (sku_id) WHERE p.kind = 'forecast'
), metrics_raw AS (
  SELECT sku_id, avg(abs(actual - predicted)) AS mae_raw,
         sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse_raw
  FROM bt GROUP BY sku_id
), attrs AS (
  SELECT s.sku_id, s.sku_name, s.category, s.unit_price, st.last_date,
         round_even(st.mu_raw * 100, 0) / 100 AS avg_daily_units
  FROM series s JOIN stats st USING (sku_id) WHERE s.pos = 1
), metrics AS (
  SELECT m.sku_id, a.sku_name, a.category, round_even(m.mae_raw * 100, 0) / 100 AS mae,
         round_even(m.rmse_raw * 100, 0) / 100 AS rmse, a.avg_daily_units
  FROM metrics_raw m JOIN attrs a USING (sku_id)
), totals AS (
  SELECT f.sku_id, a.unit_price, sum(CAST(round_even(f.units * 100, 0) AS BIGINT)) / 100.0 AS forecast_total_units,
         CAST(round_even(CAST(sum(CAST(round_even(f.units * 100, 0) AS BIGINT)) AS DECIMAL(20,0))
                         * CAST(a.unit_price AS DECIMAL(20,6)), 0) AS DOUBLE) / 100.0 AS forecast_revenue,
         sum(CAST(round_even(f.units * 100, 0) AS BIGINT)) AS cents
  FROM fc f JOIN attrs a USING (sku_id) GROUP BY f.sku_id, a.unit_price
), weeks AS (
  SELECT sku_id, sum(CAST(round_even(units * 100, 0) AS BIGINT)) FILTER (WHERE step <= 7) AS c1,
         sum(CAST(round_even(units * 100, 0) AS BIGINT)) FILTER (WHERE step > 7) AS c2
  FROM fc GROUP BY sku_id
), trends AS (
  SELECT sku_id, c1 / 700.0 AS first_week_mean, c2 / 700.0 AS second_week_mean,
         (c2 / 700.0 - c1 / 700.0) / greatest(c1 / 700.0, 0.000001) AS delta,
         CASE WHEN 100 * (c2 - c1) > 8 * greatest(c1, 0.0007) THEN 'rising'
              WHEN 100 * (c2 - c1) < -8 * greatest(c1, 0.0007) THEN 'softening'
              ELSE 'stable' END AS trend
  FROM weeks
), board AS (
  SELECT CAST(row_number() OVER (ORDER BY t.forecast_revenue DESC NULLS LAST, t.sku_id) AS INTEGER) AS rank,
         t.sku_id, a.sku_name, a.category, t.forecast_total_units, t.forecast_revenue, m.mae, tr.trend
  FROM totals t JOIN attrs a USING (sku_id) JOIN metrics m USING (sku_id) JOIN trends tr USING (sku_id)
)
SELECT h.sku_id, CAST(h.pos - greatest(h.n - 60, 0) AS INTEGER) AS seq, h.date, h.units_sold AS actual,
       CASE WHEN h.pos = h.n THEN h.units_sold END AS forecast
FROM series h WHERE h.pos > h.n - 60 AND h.sku_id IN (SELECT sku_id FROM fc)
UNION ALL
SELECT f.sku_id, CAST(least(st.n, 60) + f.step AS INTEGER) AS seq, f.date, CAST(NULL AS DOUBLE) AS actual, f.units AS forecast
FROM fc f JOIN stats st USING (sku_id)
