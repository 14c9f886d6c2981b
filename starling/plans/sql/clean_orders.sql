-- clean_orders: reference result in DuckDB SQL over the raw extracts (views named after the tables).
WITH orders_parsed AS (
  SELECT raw_id, (t_0 IS NOT NULL AND t_1 IS NOT NULL AND t_2 IS NOT NULL AND t_3 IS NOT NULL AND t_4 IS NOT NULL AND t_5 IS NOT NULL AND t_6 IS NOT NULL AND t_7 IS NOT NULL) AS present,
         lower(trim(t_0, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS order_id, lower(trim(t_1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS customer_id, lower(trim(t_2, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS order_status,
         (CASE WHEN regexp_full_match(t_3, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_3, '%Y-%m-%d %H:%M:%S') END) AS order_purchase_timestamp, (CASE WHEN regexp_full_match(t_4, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_4, '%Y-%m-%d %H:%M:%S') END) AS order_approved_at, (CASE WHEN regexp_full_match(t_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_5, '%Y-%m-%d %H:%M:%S') END) AS order_delivered_carrier_date, (CASE WHEN regexp_full_match(t_6, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_6, '%Y-%m-%d %H:%M:%S') END) AS order_delivered_customer_date, (CASE WHEN regexp_full_match(t_7, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_7, '%Y-%m-%d %H:%M:%S') END) AS order_estimated_delivery_date
  FROM (SELECT order_id AS raw_id, (CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END) AS t_0, (CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END) AS t_1, (CASE WHEN order_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_status END) AS t_2, (CASE WHEN order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_purchase_timestamp END) AS t_3, (CASE WHEN order_approved_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_approved_at END) AS t_4, (CASE WHEN order_delivered_carrier_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_carrier_date END) AS t_5, (CASE WHEN order_delivered_customer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_customer_date END) AS t_6, (CASE WHEN order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_estimated_delivery_date END) AS t_7 FROM raw_orders)),
orders_passed AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM orders_parsed
  WHERE present AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL AND order_status IN ('delivered','invoiced','shipped','processing','unavailable','canceled','created','approved') AND order_purchase_timestamp <= TIMESTAMP '2019-07-01 00:00:00' AND order_approved_at <= TIMESTAMP '2019-07-01 00:00:00' AND order_delivered_carrier_date <= TIMESTAMP '2019-07-01 00:00:00' AND order_delivered_customer_date <= TIMESTAMP '2019-07-01 00:00:00' AND order_purchase_timestamp <= order_approved_at AND order_approved_at <= order_delivered_carrier_date AND order_delivered_carrier_date <= order_delivered_customer_date AND order_purchase_timestamp <= order_estimated_delivery_date),
clean_orders AS (SELECT DISTINCT * FROM orders_passed)
SELECT * FROM clean_orders
