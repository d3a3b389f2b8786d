SELECT * REPLACE (abs(sales) AS sales, abs(quantity) AS quantity, abs(discount) AS discount)
FROM ({{parse_numbers}})
