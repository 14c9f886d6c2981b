-- clean_order_payments: reference result in DuckDB SQL over the raw extracts (views named after the tables).
WITH payments_present AS (
  SELECT lower(trim(t_0, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS order_id, (CASE WHEN (CASE WHEN NOT isnan(try_cast(t_1 AS DOUBLE)) THEN try_cast(t_1 AS DOUBLE) END) = floor((CASE WHEN NOT isnan(try_cast(t_1 AS DOUBLE)) THEN try_cast(t_1 AS DOUBLE) END)) AND abs((CASE WHEN NOT isnan(try_cast(t_1 AS DOUBLE)) THEN try_cast(t_1 AS DOUBLE) END)) <= 2147483647 THEN CAST((CASE WHEN NOT isnan(try_cast(t_1 AS DOUBLE)) THEN try_cast(t_1 AS DOUBLE) END) AS INTEGER) END) AS payment_sequential, lower(trim(t_2, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS payment_type,
         (CASE WHEN (CASE WHEN NOT isnan(try_cast(t_3 AS DOUBLE)) THEN try_cast(t_3 AS DOUBLE) END) = floor((CASE WHEN NOT isnan(try_cast(t_3 AS DOUBLE)) THEN try_cast(t_3 AS DOUBLE) END)) AND abs((CASE WHEN NOT isnan(try_cast(t_3 AS DOUBLE)) THEN try_cast(t_3 AS DOUBLE) END)) <= 2147483647 THEN CAST((CASE WHEN NOT isnan(try_cast(t_3 AS DOUBLE)) THEN try_cast(t_3 AS DOUBLE) END) AS INTEGER) END) AS payment_installments, (CASE WHEN regexp_full_match(t_4, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(t_4) AS DECIMAL(12,2)) END) AS payment_value
  FROM (SELECT (CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END) AS t_0, (CASE WHEN payment_sequential IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_sequential END) AS t_1, (CASE WHEN payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_type END) AS t_2, (CASE WHEN payment_installments IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_installments END) AS t_3, (CASE WHEN payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_value END) AS t_4 FROM raw_order_payments)
  WHERE t_0 IS NOT NULL AND t_1 IS NOT NULL AND t_2 IS NOT NULL AND t_3 IS NOT NULL AND t_4 IS NOT NULL),
payments_passed AS (
  SELECT * FROM payments_present WHERE payment_type IN ('credit_card','boleto','voucher','debit_card','not_defined') AND payment_sequential > 0 AND payment_installments >= 0 AND payment_value >= 0),
clean_order_payments AS (SELECT DISTINCT * FROM payments_passed)
SELECT * FROM clean_order_payments
