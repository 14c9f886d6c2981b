-- clean_products: reference result in DuckDB SQL over the raw extracts (views named after the tables).
WITH products_kept AS (
  SELECT * FROM (SELECT lower(trim(t_0, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS product_id, (CASE WHEN (CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END) = floor((CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END)) AND abs((CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END)) <= 2147483647 THEN CAST((CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END) AS INTEGER) END) AS product_photos_qty, (CASE WHEN NOT isnan(try_cast(t_3 AS DOUBLE)) THEN try_cast(t_3 AS DOUBLE) END) AS product_weight_g,
                        (CASE WHEN NOT isnan(try_cast(t_4 AS DOUBLE)) THEN try_cast(t_4 AS DOUBLE) END) AS product_length_cm, (CASE WHEN NOT isnan(try_cast(t_5 AS DOUBLE)) THEN try_cast(t_5 AS DOUBLE) END) AS product_height_cm, (CASE WHEN NOT isnan(try_cast(t_6 AS DOUBLE)) THEN try_cast(t_6 AS DOUBLE) END) AS product_width_cm,
                        lower(trim(t_1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS product_category_name
                 FROM (SELECT (CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END) AS t_0, (CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END) AS t_1, (CASE WHEN product_photos_qty IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_photos_qty END) AS t_2, (CASE WHEN product_weight_g IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_weight_g END) AS t_3, (CASE WHEN product_length_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_length_cm END) AS t_4, (CASE WHEN product_height_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_height_cm END) AS t_5, (CASE WHEN product_width_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_width_cm END) AS t_6 FROM raw_products)
                 WHERE t_0 IS NOT NULL AND t_1 IS NOT NULL AND t_2 IS NOT NULL AND t_3 IS NOT NULL AND t_4 IS NOT NULL AND t_5 IS NOT NULL AND t_6 IS NOT NULL)
  WHERE product_photos_qty >= 0 AND product_weight_g >= 0 AND product_length_cm >= 0 AND product_height_cm >= 0 AND product_width_cm >= 0),
products_passed AS (
  SELECT k.product_id, k.product_photos_qty, k.product_weight_g, k.product_length_cm, k.product_height_cm, k.product_width_cm,
         t.product_category_name_english AS product_category_name
  FROM products_kept k LEFT JOIN category_translation t ON k.product_category_name = t.product_category_name),
clean_products AS (SELECT DISTINCT * FROM products_passed)
SELECT * FROM clean_products
