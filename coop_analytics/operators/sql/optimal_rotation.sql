-- Best candidate per planted field: total desc (NULLs last), crop id, then price desc.
WITH latest AS (
    SELECT price_id, crop_type_id, price_per_bushel FROM commodity_prices p
    WHERE market_date = (SELECT MAX(market_date) FROM commodity_prices q WHERE q.crop_type_id = p.crop_type_id)
),
cands AS (
    SELECT f.field_id, c.crop_type_id, c.name,
           CAST(CASE WHEN f.current_crop_id = 1 THEN 10 WHEN f.current_crop_id = 2 THEN 5 ELSE 7 END AS INTEGER)
               AS rotation_score,
           l.price_per_bushel AS current_price, l.price_id
    FROM farm_fields f
    JOIN crop_types c ON c.crop_type_id <> f.current_crop_id
    LEFT JOIN latest l ON l.crop_type_id = c.crop_type_id
    WHERE f.current_crop_id IS NOT NULL
),
scored AS (
    SELECT *, CAST(rotation_score * CAST(0.6 AS DECIMAL(2,1))
                   + CAST(CAST(current_price * 10000 AS HUGEINT) // 10 AS DECIMAL(20,0)) * CAST(0.0001 AS DECIMAL(5,4))
                     * CAST(0.4 AS DECIMAL(2,1)) AS DECIMAL(22,5)) AS total_score
    FROM cands
)
SELECT field_id, crop_type_id, name, rotation_score, current_price, total_score FROM (
    SELECT *, row_number() OVER (PARTITION BY field_id
                                 ORDER BY total_score DESC NULLS LAST, crop_type_id, current_price DESC NULLS LAST) AS rk
    FROM scored) WHERE rk = 1
