SELECT * FROM customer_rfm
