WITH centres AS (
    SELECT prefix, radians(median(lat)) AS lat, radians(median(lng)) AS lng
    FROM (SELECT DISTINCT COLUMNS('_prefix$|_lat$|_lng$') FROM raw_geolocation) AS points (prefix, lat, lng)
    WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND NOT (lat = 0 AND lng = 0)
    GROUP BY prefix
)
SELECT floor(km / 250)::BIGINT * 250 AS band_km, count(*) AS items_cnt, count(DISTINCT order_id) AS orders_cnt,
    avg(km) AS avg_km, avg(item_freight)::DOUBLE AS avg_freight
FROM (
    SELECT order_id, item_freight,
        sin((c.lat - s.lat) / 2) ** 2 + cos(s.lat) * cos(c.lat) * sin((c.lng - s.lng) / 2) ** 2 AS haversine,
        2 * 6371 * atan2(sqrt(haversine), sqrt(abs(1 - haversine))) AS km
    FROM {wide_items}
    LEFT JOIN centres AS s ON s.prefix = seller_zip_code_prefix
    LEFT JOIN centres AS c ON c.prefix = customer_zip_code_prefix
)
GROUP BY ALL
