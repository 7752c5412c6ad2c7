WITH cities AS (
    SELECT customer_state AS state, customer_city AS city_spelling FROM stg_customers
    UNION ALL SELECT seller_state, seller_city FROM stg_sellers
    UNION ALL SELECT geolocation_state, geolocation_city FROM stg_geolocation
),
spellings AS (
    SELECT state, city_spelling, count(*) AS row_count, regexp_replace(lower(strip_accents(city_spelling)), '\s+', ' ', 'g') AS plain
    FROM cities WHERE city_spelling IS NOT NULL GROUP BY state, city_spelling
)
SELECT state, city_spelling, first_value(city_spelling) OVER (PARTITION BY state, plain ORDER BY row_count DESC, city_spelling) AS city_name, row_count FROM spellings
