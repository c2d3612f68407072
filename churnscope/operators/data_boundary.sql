WITH b AS (
  SELECT greatest(
    coalesce((SELECT max(start_date) FROM subscriptions), DATE '1900-01-01'),
    coalesce((SELECT max(payment_date) FROM payments), DATE '1900-01-01'),
    coalesce((SELECT max(CAST(open_time AS DATE)) FROM support_requests), DATE '1900-01-01')) AS data_end_date
)
SELECT data_end_date FROM b
