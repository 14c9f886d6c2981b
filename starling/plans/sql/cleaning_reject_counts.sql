-- cleaning_reject_counts: reference result in DuckDB SQL over the raw extracts (views named after the tables).
WITH geo_points AS (
  SELECT lpad(regexp_replace(z, '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(z, '[^0-9]', '', 'g')), 5) AS INTEGER), '0') AS zip, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(lower(strip_accents(replace(trim(c, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), chr(160), ' '))), '[^a-z\s]', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city, regexp_replace(upper(trim(s, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '[^A-Z\s]', '', 'g') AS state, (CASE WHEN NOT isnan(try_cast(la AS DOUBLE)) THEN try_cast(la AS DOUBLE) END) AS lat, (CASE WHEN NOT isnan(try_cast(ln AS DOUBLE)) THEN try_cast(ln AS DOUBLE) END) AS lng
  FROM (SELECT (CASE WHEN geolocation_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_zip_code_prefix END) AS z, (CASE WHEN geolocation_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_city END) AS c, (CASE WHEN geolocation_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_state END) AS s,
               (CASE WHEN geolocation_lat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_lat END) AS la, (CASE WHEN geolocation_lng IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_lng END) AS ln FROM raw_geolocation)
  WHERE z IS NOT NULL AND c IS NOT NULL AND s IS NOT NULL AND la IS NOT NULL AND ln IS NOT NULL
    AND (CASE WHEN NOT isnan(try_cast(la AS DOUBLE)) THEN try_cast(la AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(try_cast(ln AS DOUBLE)) THEN try_cast(ln AS DOUBLE) END) IS NOT NULL),
geo_votes AS (
  SELECT zip, city, state, avg(lat) AS lat, avg(lng) AS lng, count(*) AS votes FROM geo_points GROUP BY zip, city, state),
clean_geolocation AS (
  SELECT zip AS geolocation_zip_code_prefix, city AS geolocation_city, state AS geolocation_state, lat AS geolocation_lat, lng AS geolocation_lng
  FROM geo_votes QUALIFY row_number() OVER (PARTITION BY zip ORDER BY votes DESC, city, state) = 1),
clean_customers AS (
  SELECT DISTINCT lower(trim(i, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS customer_id, lower(trim(u, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS customer_unique_id, lpad(regexp_replace(z, '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(z, '[^0-9]', '', 'g')), 5) AS INTEGER), '0') AS customer_zip_code_prefix,
         CASE WHEN c IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(regexp_replace(regexp_replace(lower(strip_accents(replace(trim(c, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), chr(160), ' '))), '[^a-z\s]', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS customer_city, CASE WHEN s IS NULL THEN NULL ELSE regexp_replace(upper(trim(s, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '[^A-Z\s]', '', 'g') END AS customer_state
  FROM (SELECT (CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END) AS i, (CASE WHEN customer_unique_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_unique_id END) AS u, (CASE WHEN customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_zip_code_prefix END) AS z,
               (CASE WHEN customer_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_city END) AS c, (CASE WHEN customer_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_state END) AS s FROM raw_customers)
  WHERE i IS NOT NULL AND u IS NOT NULL AND z IS NOT NULL),
customers_passed AS (
  SELECT lower(trim(i, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS customer_id, lower(trim(u, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS customer_unique_id, lpad(regexp_replace(z, '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(z, '[^0-9]', '', 'g')), 5) AS INTEGER), '0') AS customer_zip_code_prefix,
         CASE WHEN c IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(regexp_replace(regexp_replace(lower(strip_accents(replace(trim(c, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), chr(160), ' '))), '[^a-z\s]', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS customer_city, CASE WHEN s IS NULL THEN NULL ELSE regexp_replace(upper(trim(s, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '[^A-Z\s]', '', 'g') END AS customer_state
  FROM (SELECT (CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END) AS i, (CASE WHEN customer_unique_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_unique_id END) AS u, (CASE WHEN customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_zip_code_prefix END) AS z,
               (CASE WHEN customer_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_city END) AS c, (CASE WHEN customer_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_state END) AS s FROM raw_customers)
  WHERE i IS NOT NULL AND u IS NOT NULL AND z IS NOT NULL),
clean_sellers AS (
  SELECT DISTINCT lower(trim(i, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS seller_id, lpad(regexp_replace(z, '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(z, '[^0-9]', '', 'g')), 5) AS INTEGER), '0') AS seller_zip_code_prefix,
         CASE WHEN c IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(regexp_replace(regexp_replace(lower(strip_accents(replace(trim(c, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), chr(160), ' '))), '[^a-z\s]', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS seller_city, CASE WHEN s IS NULL THEN NULL ELSE regexp_replace(upper(trim(s, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '[^A-Z\s]', '', 'g') END AS seller_state
  FROM (SELECT (CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END) AS i, (CASE WHEN seller_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_zip_code_prefix END) AS z, (CASE WHEN seller_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_city END) AS c, (CASE WHEN seller_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_state END) AS s FROM raw_sellers)
  WHERE i IS NOT NULL AND z IS NOT NULL),
sellers_passed AS (
  SELECT lower(trim(i, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS seller_id, lpad(regexp_replace(z, '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(z, '[^0-9]', '', 'g')), 5) AS INTEGER), '0') AS seller_zip_code_prefix,
         CASE WHEN c IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(regexp_replace(regexp_replace(lower(strip_accents(replace(trim(c, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), chr(160), ' '))), '[^a-z\s]', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS seller_city, CASE WHEN s IS NULL THEN NULL ELSE regexp_replace(upper(trim(s, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '[^A-Z\s]', '', 'g') END AS seller_state
  FROM (SELECT (CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END) AS i, (CASE WHEN seller_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_zip_code_prefix END) AS z, (CASE WHEN seller_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_city END) AS c, (CASE WHEN seller_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_state END) AS s FROM raw_sellers)
  WHERE i IS NOT NULL AND z IS NOT NULL),
products_kept AS (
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
clean_products AS (SELECT DISTINCT * FROM products_passed),
orders_parsed AS (
  SELECT raw_id, (t_0 IS NOT NULL AND t_1 IS NOT NULL AND t_2 IS NOT NULL AND t_3 IS NOT NULL AND t_4 IS NOT NULL AND t_5 IS NOT NULL AND t_6 IS NOT NULL AND t_7 IS NOT NULL) AS present,
         lower(trim(t_0, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS order_id, lower(trim(t_1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS customer_id, lower(trim(t_2, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS order_status,
         (CASE WHEN regexp_full_match(t_3, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_3, '%Y-%m-%d %H:%M:%S') END) AS order_purchase_timestamp, (CASE WHEN regexp_full_match(t_4, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_4, '%Y-%m-%d %H:%M:%S') END) AS order_approved_at, (CASE WHEN regexp_full_match(t_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_5, '%Y-%m-%d %H:%M:%S') END) AS order_delivered_carrier_date, (CASE WHEN regexp_full_match(t_6, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_6, '%Y-%m-%d %H:%M:%S') END) AS order_delivered_customer_date, (CASE WHEN regexp_full_match(t_7, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_7, '%Y-%m-%d %H:%M:%S') END) AS order_estimated_delivery_date
  FROM (SELECT order_id AS raw_id, (CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END) AS t_0, (CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END) AS t_1, (CASE WHEN order_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_status END) AS t_2, (CASE WHEN order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_purchase_timestamp END) AS t_3, (CASE WHEN order_approved_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_approved_at END) AS t_4, (CASE WHEN order_delivered_carrier_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_carrier_date END) AS t_5, (CASE WHEN order_delivered_customer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_customer_date END) AS t_6, (CASE WHEN order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_estimated_delivery_date END) AS t_7 FROM raw_orders)),
orders_passed AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM orders_parsed
  WHERE present AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL AND order_status IN ('delivered','invoiced','shipped','processing','unavailable','canceled','created','approved') AND order_purchase_timestamp <= TIMESTAMP '2019-07-01 00:00:00' AND order_approved_at <= TIMESTAMP '2019-07-01 00:00:00' AND order_delivered_carrier_date <= TIMESTAMP '2019-07-01 00:00:00' AND order_delivered_customer_date <= TIMESTAMP '2019-07-01 00:00:00' AND order_purchase_timestamp <= order_approved_at AND order_approved_at <= order_delivered_carrier_date AND order_delivered_carrier_date <= order_delivered_customer_date AND order_purchase_timestamp <= order_estimated_delivery_date),
clean_orders AS (SELECT DISTINCT * FROM orders_passed),
items_passed AS (
  SELECT * FROM (SELECT lower(trim(t_0, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS order_id, lower(trim(t_1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS order_item_id, lower(trim(t_2, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS product_id, lower(trim(t_3, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS seller_id,
                        (CASE WHEN regexp_full_match(t_4, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_4, '%Y-%m-%d %H:%M:%S') END) AS shipping_limit_date, (CASE WHEN regexp_full_match(t_5, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(t_5) AS DECIMAL(12,2)) END) AS price, (CASE WHEN regexp_full_match(t_6, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(t_6) AS DECIMAL(12,2)) END) AS freight_value
                 FROM (SELECT (CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END) AS t_0, (CASE WHEN order_item_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_item_id END) AS t_1, (CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END) AS t_2, (CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END) AS t_3, (CASE WHEN shipping_limit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE shipping_limit_date END) AS t_4, (CASE WHEN price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE price END) AS t_5, (CASE WHEN freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE freight_value END) AS t_6 FROM raw_order_items)
                 WHERE t_0 IS NOT NULL AND t_1 IS NOT NULL AND t_2 IS NOT NULL AND t_3 IS NOT NULL AND t_4 IS NOT NULL AND t_5 IS NOT NULL AND t_6 IS NOT NULL)
  WHERE price > 0 AND freight_value >= 0),
clean_order_items AS (SELECT DISTINCT * FROM items_passed),
payments_present AS (
  SELECT lower(trim(t_0, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS order_id, (CASE WHEN (CASE WHEN NOT isnan(try_cast(t_1 AS DOUBLE)) THEN try_cast(t_1 AS DOUBLE) END) = floor((CASE WHEN NOT isnan(try_cast(t_1 AS DOUBLE)) THEN try_cast(t_1 AS DOUBLE) END)) AND abs((CASE WHEN NOT isnan(try_cast(t_1 AS DOUBLE)) THEN try_cast(t_1 AS DOUBLE) END)) <= 2147483647 THEN CAST((CASE WHEN NOT isnan(try_cast(t_1 AS DOUBLE)) THEN try_cast(t_1 AS DOUBLE) END) AS INTEGER) END) AS payment_sequential, lower(trim(t_2, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS payment_type,
         (CASE WHEN (CASE WHEN NOT isnan(try_cast(t_3 AS DOUBLE)) THEN try_cast(t_3 AS DOUBLE) END) = floor((CASE WHEN NOT isnan(try_cast(t_3 AS DOUBLE)) THEN try_cast(t_3 AS DOUBLE) END)) AND abs((CASE WHEN NOT isnan(try_cast(t_3 AS DOUBLE)) THEN try_cast(t_3 AS DOUBLE) END)) <= 2147483647 THEN CAST((CASE WHEN NOT isnan(try_cast(t_3 AS DOUBLE)) THEN try_cast(t_3 AS DOUBLE) END) AS INTEGER) END) AS payment_installments, (CASE WHEN regexp_full_match(t_4, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(t_4) AS DECIMAL(12,2)) END) AS payment_value
  FROM (SELECT (CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END) AS t_0, (CASE WHEN payment_sequential IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_sequential END) AS t_1, (CASE WHEN payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_type END) AS t_2, (CASE WHEN payment_installments IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_installments END) AS t_3, (CASE WHEN payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_value END) AS t_4 FROM raw_order_payments)
  WHERE t_0 IS NOT NULL AND t_1 IS NOT NULL AND t_2 IS NOT NULL AND t_3 IS NOT NULL AND t_4 IS NOT NULL),
payments_passed AS (
  SELECT * FROM payments_present WHERE payment_type IN ('credit_card','boleto','voucher','debit_card','not_defined') AND payment_sequential > 0 AND payment_installments >= 0 AND payment_value >= 0),
clean_order_payments AS (SELECT DISTINCT * FROM payments_passed),
clean_reviews AS (
  SELECT line_no, v AS value FROM (
    SELECT line_no, trim(regexp_replace(regexp_replace(value, '[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]+', '', 'g'), '["\r\n\t]', ' ', 'g'), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS v
    FROM review_lines) WHERE v <> '')
SELECT 'raw_geolocation' AS source, (SELECT count(*) FROM raw_geolocation) AS input_rows, (SELECT count(*) FROM clean_geolocation) AS kept_rows, (SELECT count(*) FROM raw_geolocation) - (SELECT count(*) FROM geo_points) AS dropped_rows, (SELECT count(*) FROM geo_points) - (SELECT count(*) FROM clean_geolocation) AS duplicate_rows
UNION ALL SELECT 'raw_customers' AS source, (SELECT count(*) FROM raw_customers) AS input_rows, (SELECT count(*) FROM clean_customers) AS kept_rows, (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM customers_passed) AS dropped_rows, (SELECT count(*) FROM customers_passed) - (SELECT count(*) FROM clean_customers) AS duplicate_rows
UNION ALL SELECT 'raw_sellers' AS source, (SELECT count(*) FROM raw_sellers) AS input_rows, (SELECT count(*) FROM clean_sellers) AS kept_rows, (SELECT count(*) FROM raw_sellers) - (SELECT count(*) FROM sellers_passed) AS dropped_rows, (SELECT count(*) FROM sellers_passed) - (SELECT count(*) FROM clean_sellers) AS duplicate_rows
UNION ALL SELECT 'raw_products' AS source, (SELECT count(*) FROM raw_products) AS input_rows, (SELECT count(*) FROM clean_products) AS kept_rows, (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM products_passed) AS dropped_rows, (SELECT count(*) FROM products_passed) - (SELECT count(*) FROM clean_products) AS duplicate_rows
UNION ALL SELECT 'raw_orders' AS source, (SELECT count(*) FROM raw_orders) AS input_rows, (SELECT count(*) FROM clean_orders) AS kept_rows, (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM orders_passed) AS dropped_rows, (SELECT count(*) FROM orders_passed) - (SELECT count(*) FROM clean_orders) AS duplicate_rows
UNION ALL SELECT 'raw_order_items' AS source, (SELECT count(*) FROM raw_order_items) AS input_rows, (SELECT count(*) FROM clean_order_items) AS kept_rows, (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM items_passed) AS dropped_rows, (SELECT count(*) FROM items_passed) - (SELECT count(*) FROM clean_order_items) AS duplicate_rows
UNION ALL SELECT 'raw_order_payments' AS source, (SELECT count(*) FROM raw_order_payments) AS input_rows, (SELECT count(*) FROM clean_order_payments) AS kept_rows, (SELECT count(*) FROM raw_order_payments) - (SELECT count(*) FROM payments_passed) AS dropped_rows, (SELECT count(*) FROM payments_passed) - (SELECT count(*) FROM clean_order_payments) AS duplicate_rows
UNION ALL SELECT 'review_lines' AS source, (SELECT count(*) FROM review_lines) AS input_rows, (SELECT count(*) FROM clean_reviews) AS kept_rows, (SELECT count(*) FROM review_lines) - (SELECT count(*) FROM clean_reviews) AS dropped_rows, (SELECT count(*) FROM clean_reviews) - (SELECT count(*) FROM clean_reviews) AS duplicate_rows
