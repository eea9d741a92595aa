SELECT DISTINCT * EXCLUDE received_on FROM billing_transactions
