-- Best candidate per planted field, the score taken from soil-specific rules, then any-soil rules, then the default.
WITH latest AS (
    SELECT price_id, crop_type_id, price_per_bushel FROM commodity_prices p
    WHERE market_date = (SELECT MAX(market_date) FROM commodity_prices q WHERE q.crop_type_id = p.crop_type_id)
),
cands AS (
    SELECT f.field_id, f.current_crop_id, lower(trim(f.soil_type, ' ')) AS soil, c.crop_type_id, c.name,
           l.price_per_bushel AS current_price
    FROM farm_fields f
    JOIN crop_types c ON c.crop_type_id <> f.current_crop_id
    LEFT JOIN latest l ON l.crop_type_id = c.crop_type_id
    WHERE f.current_crop_id IS NOT NULL
),
rules AS (
    SELECT previous_crop_id, lower(trim(soil_type, ' ')) AS soil, candidate_crop_id,
           arg_min(rotation_score, rule_id) AS rotation_score
    FROM rotation_rules GROUP BY ALL
),
ruled AS (
    SELECT k.*, CAST(COALESCE(
               (SELECT r.rotation_score FROM rules r WHERE r.previous_crop_id = k.current_crop_id
                  AND r.candidate_crop_id = k.crop_type_id AND r.soil = k.soil),
               (SELECT r.rotation_score FROM rules r WHERE r.previous_crop_id = k.current_crop_id
                  AND r.candidate_crop_id = k.crop_type_id AND r.soil IS NULL),
               CASE WHEN k.current_crop_id = 1 THEN 10 WHEN k.current_crop_id = 2 THEN 5 ELSE 7 END) AS INTEGER)
           AS rotation_score
    FROM cands k
),
scored AS (
    SELECT *, CAST(rotation_score * CAST(0.6 AS DECIMAL(2,1))
                   + CAST(CAST(current_price * 10000 AS HUGEINT) // 10 AS DECIMAL(20,0)) * CAST(0.0001 AS DECIMAL(5,4))
                     * CAST(0.4 AS DECIMAL(2,1)) AS DECIMAL(22,5)) AS total_score
    FROM ruled
)
SELECT field_id, crop_type_id, name, rotation_score, current_price, total_score FROM (
    SELECT *, row_number() OVER (PARTITION BY field_id
                                 ORDER BY total_score DESC NULLS LAST, crop_type_id, current_price DESC NULLS LAST) AS rk
    FROM scored) WHERE rk = 1
