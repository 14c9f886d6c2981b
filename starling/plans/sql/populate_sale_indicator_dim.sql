-- populate_sale_indicator_dim: reference result in DuckDB SQL over the raw extracts (views named after the tables).
WITH sale_indicator_dim AS (
  SELECT (substr(md5(concat_ws(chr(31), 'sale_indicator', coalesce(CAST(order_status AS VARCHAR), chr(0)), coalesce(CAST(payment_type AS VARCHAR), chr(0)), coalesce(CAST(payment_sequential AS VARCHAR), chr(0)), coalesce(CAST(payment_installments AS VARCHAR), chr(0)))),1,8)||'-'||substr(md5(concat_ws(chr(31), 'sale_indicator', coalesce(CAST(order_status AS VARCHAR), chr(0)), coalesce(CAST(payment_type AS VARCHAR), chr(0)), coalesce(CAST(payment_sequential AS VARCHAR), chr(0)), coalesce(CAST(payment_installments AS VARCHAR), chr(0)))),9,4)||'-'||substr(md5(concat_ws(chr(31), 'sale_indicator', coalesce(CAST(order_status AS VARCHAR), chr(0)), coalesce(CAST(payment_type AS VARCHAR), chr(0)), coalesce(CAST(payment_sequential AS VARCHAR), chr(0)), coalesce(CAST(payment_installments AS VARCHAR), chr(0)))),13,4)||'-'||substr(md5(concat_ws(chr(31), 'sale_indicator', coalesce(CAST(order_status AS VARCHAR), chr(0)), coalesce(CAST(payment_type AS VARCHAR), chr(0)), coalesce(CAST(payment_sequential AS VARCHAR), chr(0)), coalesce(CAST(payment_installments AS VARCHAR), chr(0)))),17,4)||'-'||substr(md5(concat_ws(chr(31), 'sale_indicator', coalesce(CAST(order_status AS VARCHAR), chr(0)), coalesce(CAST(payment_type AS VARCHAR), chr(0)), coalesce(CAST(payment_sequential AS VARCHAR), chr(0)), coalesce(CAST(payment_installments AS VARCHAR), chr(0)))),21,12)) AS sale_indicator_key,
         order_status, payment_type, payment_sequential, payment_installments
  FROM (SELECT CAST(s AS INTEGER) AS payment_sequential FROM range(1, 30) t(s))
  CROSS JOIN (SELECT CAST(i AS INTEGER) AS payment_installments FROM range(0, 25) t(i))
  CROSS JOIN (SELECT unnest(['credit_card','boleto','voucher','debit_card','not_defined']) AS payment_type)
  CROSS JOIN (SELECT unnest(['delivered','invoiced','shipped','processing','unavailable','canceled','created','approved']) AS order_status))
SELECT *, TIMESTAMP '2019-07-01 00:00:00' AS created_at, TIMESTAMP '2019-07-01 00:00:00' AS modified_at FROM sale_indicator_dim
