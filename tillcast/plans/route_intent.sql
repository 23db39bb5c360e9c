-- Keyword routing of each planning question: first matching rule wins.
WITH q AS (
  SELECT question_id, lower(question) AS t,
         coalesce(length(question) BETWEEN 3 AND 800, false) AS ok
  FROM questions
), routed AS (
  SELECT question_id,
         CASE WHEN NOT ok THEN 'invalid'
              WHEN contains(t, 'restock') OR contains(t, 'stock') OR contains(t, 'inventory') OR contains(t, 'reorder') THEN 'restock'
              WHEN contains(t, 'revenue') OR contains(t, 'money') OR contains(t, 'sales') OR contains(t, 'rupee')
                   OR contains(t, 'inr') OR contains(t, 'top sku') OR contains(t, 'highest') THEN 'revenue'
              WHEN contains(t, 'mae') OR contains(t, 'rmse') OR contains(t, 'accuracy') OR contains(t, 'error')
                   OR contains(t, 'reliable') THEN 'accuracy'
              WHEN contains(t, 'dairy') OR contains(t, 'beverages') OR contains(t, 'bakery') OR contains(t, 'grocery')
                   OR contains(t, 'snacks') THEN 'category'
              ELSE 'brief' END AS intent,
         CASE WHEN contains(t, 'dairy') THEN 'Dairy' WHEN contains(t, 'beverages') THEN 'Beverages'
              WHEN contains(t, 'bakery') THEN 'Bakery' WHEN contains(t, 'grocery') THEN 'Grocery'
              WHEN contains(t, 'snacks') THEN 'Snacks' END AS cat
  FROM q
)
SELECT question_id, intent, CASE WHEN intent = 'category' THEN cat END AS category FROM routed
