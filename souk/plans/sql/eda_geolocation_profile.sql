SELECT count(*) AS total_rows, count(DISTINCT geolocation_zip_code_prefix) AS distinct_zip_prefixes,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS duplicate_excess_rows,
       count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL OR geolocation_lat IS NULL OR geolocation_lng IS NULL OR geolocation_city IS NULL OR geolocation_state IS NULL) AS null_rows,
       min(geolocation_lat) AS min_lat, max(geolocation_lat) AS max_lat, min(geolocation_lng) AS min_lng, max(geolocation_lng) AS max_lng,
       count(DISTINCT geolocation_state) AS states FROM geolocation
