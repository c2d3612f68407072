WITH r AS (SELECT DISTINCT * FROM support_requests),
b AS (
  SELECT greatest(
    coalesce((SELECT max(start_date) FROM subscriptions), DATE '1900-01-01'),
    coalesce((SELECT max(payment_date) FROM payments), DATE '1900-01-01'),
    coalesce((SELECT max(CAST(open_time AS DATE)) FROM support_requests), DATE '1900-01-01')) AS data_end_date
),
flagged AS (
  SELECT r.request_id, r.csr_id,
    CAST(r.open_time + INTERVAL 7 DAY AS DATE) <= (SELECT data_end_date FROM b) AS judged,
    EXISTS (SELECT 1 FROM r AS later
            WHERE later.customer_id = r.customer_id
              AND later.open_time > r.open_time
              AND later.open_time <= r.open_time + INTERVAL 7 DAY) AS followed_up
  FROM r
),
d AS (SELECT csr_id, min(csr_name) AS csr_name, min(employment_type) AS employment_type
      FROM (SELECT DISTINCT * FROM customer_service_rep) GROUP BY csr_id)
SELECT f.csr_id, d.csr_name, d.employment_type,
  count(*) AS requests,
  count(*) FILTER (WHERE judged) AS judged_requests,
  count(*) FILTER (WHERE judged AND NOT followed_up) AS resolved_first_contact,
  CAST(count(*) FILTER (WHERE judged AND NOT followed_up) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE judged), 0) AS first_contact_resolution_rate
FROM flagged AS f LEFT JOIN d ON d.csr_id = f.csr_id
GROUP BY f.csr_id, d.csr_name, d.employment_type
