-- load_all_customer_dim: reference result in DuckDB SQL over the raw extracts (views named after the tables).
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
geolocation_dim AS (
  SELECT (substr(md5(concat_ws(chr(31), 'geolocation', coalesce(CAST(zip_code_prefix AS VARCHAR), chr(0)))),1,8)||'-'||substr(md5(concat_ws(chr(31), 'geolocation', coalesce(CAST(zip_code_prefix AS VARCHAR), chr(0)))),9,4)||'-'||substr(md5(concat_ws(chr(31), 'geolocation', coalesce(CAST(zip_code_prefix AS VARCHAR), chr(0)))),13,4)||'-'||substr(md5(concat_ws(chr(31), 'geolocation', coalesce(CAST(zip_code_prefix AS VARCHAR), chr(0)))),17,4)||'-'||substr(md5(concat_ws(chr(31), 'geolocation', coalesce(CAST(zip_code_prefix AS VARCHAR), chr(0)))),21,12)) AS geolocation_key, zip_code_prefix, city, state, latitude, longitude, TIMESTAMP '2019-07-01 00:00:00' AS created_at, TIMESTAMP '2019-07-01 00:00:00' AS modified_at
  FROM (SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_city AS city, geolocation_state AS state, geolocation_lat AS latitude, geolocation_lng AS longitude
        FROM stage_geolocation QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_city ASC NULLS LAST, geolocation_state ASC NULLS LAST, geolocation_lat ASC NULLS LAST, geolocation_lng ASC NULLS LAST) = 1)),
current_customer_dim AS (
  SELECT (substr(md5(concat_ws(chr(31), 'customer', coalesce(CAST(p.customer_unique_id AS VARCHAR), chr(0)))),1,8)||'-'||substr(md5(concat_ws(chr(31), 'customer', coalesce(CAST(p.customer_unique_id AS VARCHAR), chr(0)))),9,4)||'-'||substr(md5(concat_ws(chr(31), 'customer', coalesce(CAST(p.customer_unique_id AS VARCHAR), chr(0)))),13,4)||'-'||substr(md5(concat_ws(chr(31), 'customer', coalesce(CAST(p.customer_unique_id AS VARCHAR), chr(0)))),17,4)||'-'||substr(md5(concat_ws(chr(31), 'customer', coalesce(CAST(p.customer_unique_id AS VARCHAR), chr(0)))),21,12)) AS durable_customer_key, p.customer_unique_id, g.geolocation_key AS customer_geolocation_key, TIMESTAMP '2019-07-01 00:00:00' AS created_at, TIMESTAMP '2019-07-01 00:00:00' AS modified_at
  FROM (SELECT * FROM stage_customers QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST) = 1) p
  JOIN geolocation_dim g ON p.customer_zip_code_prefix = g.zip_code_prefix),
all_customer_dim AS (
  SELECT (substr(md5(concat_ws(chr(31), 'customer_version', coalesce(CAST(c.customer_id AS VARCHAR), chr(0)), coalesce(CAST(TIMESTAMP '2019-07-01 00:00:00' AS VARCHAR), chr(0)))),1,8)||'-'||substr(md5(concat_ws(chr(31), 'customer_version', coalesce(CAST(c.customer_id AS VARCHAR), chr(0)), coalesce(CAST(TIMESTAMP '2019-07-01 00:00:00' AS VARCHAR), chr(0)))),9,4)||'-'||substr(md5(concat_ws(chr(31), 'customer_version', coalesce(CAST(c.customer_id AS VARCHAR), chr(0)), coalesce(CAST(TIMESTAMP '2019-07-01 00:00:00' AS VARCHAR), chr(0)))),13,4)||'-'||substr(md5(concat_ws(chr(31), 'customer_version', coalesce(CAST(c.customer_id AS VARCHAR), chr(0)), coalesce(CAST(TIMESTAMP '2019-07-01 00:00:00' AS VARCHAR), chr(0)))),17,4)||'-'||substr(md5(concat_ws(chr(31), 'customer_version', coalesce(CAST(c.customer_id AS VARCHAR), chr(0)), coalesce(CAST(TIMESTAMP '2019-07-01 00:00:00' AS VARCHAR), chr(0)))),21,12)) AS customer_key, d.durable_customer_key, c.customer_id, g.geolocation_key AS customer_geolocation_key,
         TIMESTAMP '2019-07-01 00:00:00' AS effective_at, TIMESTAMP '9999-12-31 23:59:59' AS expired_at, 'is_current' AS current_flag
  FROM stage_customers c JOIN current_customer_dim d ON c.customer_unique_id = d.customer_unique_id
  JOIN geolocation_dim g ON c.customer_zip_code_prefix = g.zip_code_prefix)
SELECT * FROM all_customer_dim
