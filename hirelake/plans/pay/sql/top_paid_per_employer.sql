SELECT * REPLACE (n::INT AS n) FROM ({{pay_order_per_employer}}) WHERE n <= 1000
