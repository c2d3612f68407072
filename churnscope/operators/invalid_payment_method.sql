SELECT * FROM payments WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Credit Card', 'Debit Card', 'Bank Transfer', 'Cash', 'PayPal')
