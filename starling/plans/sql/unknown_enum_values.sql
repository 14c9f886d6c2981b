-- unknown_enum_values: reference result in DuckDB SQL over the raw extracts (views named after the tables).
SELECT 'order_status' AS column_name, v AS value, count(*) AS row_count FROM (SELECT lower(trim((CASE WHEN order_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_status END), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS v FROM raw_orders) WHERE v IS NOT NULL AND v NOT IN ('delivered','invoiced','shipped','processing','unavailable','canceled','created','approved') GROUP BY v UNION ALL SELECT 'payment_type', v, count(*) FROM (SELECT lower(trim((CASE WHEN payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_type END), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS v FROM raw_order_payments) WHERE v IS NOT NULL AND v NOT IN ('credit_card','boleto','voucher','debit_card','not_defined') GROUP BY v
