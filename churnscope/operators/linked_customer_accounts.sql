-- Every account that can be reached from another over equal addresses or numbers, pair by pair.
WITH RECURSIVE contact AS (
  SELECT customer_id, 'email' AS kind, lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS value FROM customers
  UNION
  SELECT p.customer_id, 'number', regexp_replace(regexp_replace(p.phone_number, '\s+', '', 'g'), '^\+44', '0')
  FROM phone_number p WHERE EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = p.customer_id)
),
reach(a, b) AS (
  SELECT customer_id, customer_id FROM customers
  UNION
  SELECT r.a, y.customer_id FROM reach r
  JOIN contact x ON x.customer_id = r.b AND x.value <> ''
  JOIN contact y ON y.kind = x.kind AND y.value = x.value
)
SELECT a AS customer_id, min(b) AS account_group_id, count(*) AS group_size FROM reach GROUP BY a
