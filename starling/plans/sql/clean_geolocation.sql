-- clean_geolocation: reference result in DuckDB SQL over the raw extracts (views named after the tables).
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
  FROM geo_votes QUALIFY row_number() OVER (PARTITION BY zip ORDER BY votes DESC, city, state) = 1)
SELECT * FROM clean_geolocation
