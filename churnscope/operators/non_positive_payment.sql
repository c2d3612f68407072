SELECT * FROM payments WHERE amount <= 0
