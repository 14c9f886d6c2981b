-- nearest_product_seller: every item against every located seller of its product.
WITH fact AS MATERIALIZED (SELECT * FROM {{load_item_sale_fact}}),
places AS MATERIALIZED (
  SELECT geolocation_key, latitude, longitude FROM {{load_geolocation_dim}}
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
sellers AS MATERIALIZED (
  SELECT s.seller_key, s.seller_id, g.latitude, g.longitude
  FROM {{load_seller_dim}} s JOIN places g ON s.seller_geolocation_key = g.geolocation_key),
buyers AS MATERIALIZED (
  SELECT c.customer_key, g.latitude, g.longitude
  FROM {{load_all_customer_dim}} c JOIN places g ON c.customer_geolocation_key = g.geolocation_key),
stock AS (
  SELECT DISTINCT f.durable_product_key, s.* FROM fact f JOIN sellers s USING (seller_key)),
ways AS (
  SELECT f.order_id, f.order_item_id, s.seller_id, s.seller_key = f.seller_key AS own,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(s.latitude)) / 2), 2)
      + cos(radians(s.latitude)) * cos(radians(b.latitude))
      * pow(sin((radians(b.longitude) - radians(s.longitude)) / 2), 2)))) AS km
  FROM fact f JOIN buyers b USING (customer_key)
  JOIN stock s ON s.durable_product_key = f.durable_product_key),
least_ways AS (
  SELECT *, min(km) OVER (PARTITION BY order_id, order_item_id) AS least_km FROM ways)
SELECT f.order_id, f.order_item_id, min(w.km) FILTER (w.own) AS distance_km,
       min(w.km) AS nearest_km,
       min(w.seller_id) FILTER (w.km <= w.least_km + 0.001) AS nearest_seller_id
FROM fact f LEFT JOIN least_ways w USING (order_id, order_item_id)
GROUP BY f.order_id, f.order_item_id
