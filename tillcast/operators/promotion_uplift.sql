-- Each SKU's promotion rows against ordinary rows of the same store and weekday, at most 28 days away.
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
  SELECT date, store_id, sku_id, units_sold, coalesce(promo_flag > 0, false) AS promoted,
         CASE WHEN NOT isnan(revenue) THEN revenue END AS revenue
  FROM ranked WHERE rn = 1
), compared AS (
  SELECT p.date, p.store_id, p.sku_id, p.units_sold, p.revenue,
         AVG(o.units_sold) AS usual_units, AVG(o.revenue) AS usual_revenue
  FROM daily p LEFT JOIN daily o
    ON o.sku_id = p.sku_id AND o.store_id IS NOT DISTINCT FROM p.store_id AND NOT o.promoted
   AND abs(date_diff('day', o.date, p.date)) IN (7, 14, 21, 28)
  WHERE p.promoted
  GROUP BY ALL
), totals AS (
  SELECT sku_id, COUNT(*) AS promo_rows, COUNT(usual_units) AS compared_rows,
         SUM(units_sold) FILTER (usual_units IS NOT NULL) AS units, SUM(usual_units) AS baseline_units,
         SUM(revenue) FILTER (usual_revenue IS NOT NULL) AS revenue,
         SUM(usual_revenue) FILTER (revenue IS NOT NULL) AS baseline_revenue
  FROM compared GROUP BY sku_id
)
SELECT sku_id, promo_rows, compared_rows, units, baseline_units,
       CASE WHEN baseline_units <> 0
            THEN round_even((units - baseline_units) * 100 / baseline_units * 100, 0) / 100 END AS uplift_pct,
       revenue, baseline_revenue
FROM totals
