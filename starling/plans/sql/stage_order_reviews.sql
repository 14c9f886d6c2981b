-- stage_order_reviews: reference result in DuckDB SQL over the raw extracts (views named after the tables).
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
stage_geolocation AS (
  SELECT lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0') AS geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
  FROM clean_geolocation),
clean_customers AS (
  SELECT DISTINCT lower(trim(i, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS customer_id, lower(trim(u, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS customer_unique_id, lpad(regexp_replace(z, '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(z, '[^0-9]', '', 'g')), 5) AS INTEGER), '0') AS customer_zip_code_prefix,
         CASE WHEN c IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(regexp_replace(regexp_replace(lower(strip_accents(replace(trim(c, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), chr(160), ' '))), '[^a-z\s]', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS customer_city, CASE WHEN s IS NULL THEN NULL ELSE regexp_replace(upper(trim(s, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '[^A-Z\s]', '', 'g') END AS customer_state
  FROM (SELECT (CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END) AS i, (CASE WHEN customer_unique_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_unique_id END) AS u, (CASE WHEN customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_zip_code_prefix END) AS z,
               (CASE WHEN customer_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_city END) AS c, (CASE WHEN customer_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_state END) AS s FROM raw_customers)
  WHERE i IS NOT NULL AND u IS NOT NULL AND z IS NOT NULL),
stage_customers AS (
  SELECT customer_id, customer_unique_id, customer_city, customer_state, customer_zip_code_prefix FROM (
    SELECT customer_id, customer_unique_id, lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0') AS customer_zip_code_prefix, customer_city, customer_state FROM clean_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id ASC NULLS LAST, lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0') ASC NULLS LAST, customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) = 1)
  WHERE customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM stage_geolocation)),
orders_parsed AS (
  SELECT raw_id, (t_0 IS NOT NULL AND t_1 IS NOT NULL AND t_2 IS NOT NULL AND t_3 IS NOT NULL AND t_4 IS NOT NULL AND t_5 IS NOT NULL AND t_6 IS NOT NULL AND t_7 IS NOT NULL) AS present,
         lower(trim(t_0, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS order_id, lower(trim(t_1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS customer_id, lower(trim(t_2, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS order_status,
         (CASE WHEN regexp_full_match(t_3, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_3, '%Y-%m-%d %H:%M:%S') END) AS order_purchase_timestamp, (CASE WHEN regexp_full_match(t_4, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_4, '%Y-%m-%d %H:%M:%S') END) AS order_approved_at, (CASE WHEN regexp_full_match(t_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_5, '%Y-%m-%d %H:%M:%S') END) AS order_delivered_carrier_date, (CASE WHEN regexp_full_match(t_6, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_6, '%Y-%m-%d %H:%M:%S') END) AS order_delivered_customer_date, (CASE WHEN regexp_full_match(t_7, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_7, '%Y-%m-%d %H:%M:%S') END) AS order_estimated_delivery_date
  FROM (SELECT order_id AS raw_id, (CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END) AS t_0, (CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END) AS t_1, (CASE WHEN order_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_status END) AS t_2, (CASE WHEN order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_purchase_timestamp END) AS t_3, (CASE WHEN order_approved_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_approved_at END) AS t_4, (CASE WHEN order_delivered_carrier_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_carrier_date END) AS t_5, (CASE WHEN order_delivered_customer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_customer_date END) AS t_6, (CASE WHEN order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_estimated_delivery_date END) AS t_7 FROM raw_orders)),
orders_passed AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM orders_parsed
  WHERE present AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL AND order_status IN ('delivered','invoiced','shipped','processing','unavailable','canceled','created','approved') AND order_purchase_timestamp <= TIMESTAMP '2019-07-01 00:00:00' AND order_approved_at <= TIMESTAMP '2019-07-01 00:00:00' AND order_delivered_carrier_date <= TIMESTAMP '2019-07-01 00:00:00' AND order_delivered_customer_date <= TIMESTAMP '2019-07-01 00:00:00' AND order_purchase_timestamp <= order_approved_at AND order_approved_at <= order_delivered_carrier_date AND order_delivered_carrier_date <= order_delivered_customer_date AND order_purchase_timestamp <= order_estimated_delivery_date),
clean_orders AS (SELECT DISTINCT * FROM orders_passed),
stage_orders AS (
  SELECT * FROM (SELECT * FROM clean_orders
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_id ASC NULLS LAST, order_status ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST, order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST, order_estimated_delivery_date ASC NULLS LAST) = 1)
  WHERE customer_id IN (SELECT customer_id FROM stage_customers)),
stage_order_reviews AS (
  SELECT * FROM (
    SELECT * FROM (SELECT lower(trim(t_0, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS review_id, lower(trim(t_1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS order_id,
                          CASE WHEN (CASE WHEN (CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END) = floor((CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END)) AND abs((CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END)) <= 2147483647 THEN CAST((CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END) AS INTEGER) END) BETWEEN 1 AND 5 THEN (CASE WHEN (CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END) = floor((CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END)) AND abs((CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END)) <= 2147483647 THEN CAST((CASE WHEN NOT isnan(try_cast(t_2 AS DOUBLE)) THEN try_cast(t_2 AS DOUBLE) END) AS INTEGER) END) END AS review_score,
                          t_3 AS review_comment_title, t_4 AS review_comment_message, (CASE WHEN regexp_full_match(t_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_5, '%Y-%m-%d %H:%M:%S') END) AS review_creation_date, (CASE WHEN regexp_full_match(t_6, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t_6, '%Y-%m-%d %H:%M:%S') END) AS review_answer_timestamp
                   FROM (SELECT (CASE WHEN review_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_id END) AS t_0, (CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END) AS t_1, (CASE WHEN review_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_score END) AS t_2, (CASE WHEN review_comment_title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_comment_title END) AS t_3, (CASE WHEN review_comment_message IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_comment_message END) AS t_4, (CASE WHEN review_creation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_creation_date END) AS t_5, (CASE WHEN review_answer_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_answer_timestamp END) AS t_6 FROM raw_order_reviews))
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY order_id ASC NULLS LAST, review_score ASC NULLS LAST, review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST, review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST) = 1)
  WHERE order_id IN (SELECT order_id FROM stage_orders))
SELECT * FROM stage_order_reviews
