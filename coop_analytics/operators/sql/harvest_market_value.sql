-- Each harvest at its crop's latest quote on or before the harvest date.
WITH h AS (
    SELECT DISTINCT harvest_id, crop_type_id, harvest_date, CAST(quantity * CASE lower(rtrim(unit_type, ' ')) WHEN 'bushels' THEN CAST(1 AS DECIMAL(9,7)) WHEN 'tonnes' THEN CAST(36.7437 AS DECIMAL(9,7)) WHEN 'hundredweight' THEN CAST(1.667 AS DECIMAL(9,7)) WHEN 'kilograms' THEN CAST(0.0367437 AS DECIMAL(9,7)) ELSE CAST(1 AS DECIMAL(9,7)) END AS DECIMAL(12,2)) AS yield_bushels FROM harvests
),
p AS (
    SELECT h.harvest_id, q.price_id, q.market_date, q.price_per_bushel,
           row_number() OVER (PARTITION BY h.harvest_id ORDER BY q.market_date DESC, q.price_id DESC) AS place
    FROM h JOIN commodity_prices q ON q.crop_type_id = h.crop_type_id AND q.market_date <= h.harvest_date
)
SELECT h.*, p.price_id, p.market_date, p.price_per_bushel,
       CAST(CAST(h.yield_bushels AS DECIMAL(18,2)) * p.price_per_bushel AS DECIMAL(38,4)) AS market_value
FROM h LEFT JOIN p ON p.harvest_id = h.harvest_id AND p.place = 1
