SELECT max(amount) AS max_amount, min(amount) AS min_amount, CAST(round(sum(CAST(amount AS DECIMAL(38,2))) / count(amount), 6) AS DECIMAL(14,6)) AS avg_amount FROM payments
