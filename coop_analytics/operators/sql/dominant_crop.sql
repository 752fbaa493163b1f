-- Highest-yield crop per member over all years; ties to the lowest crop id.
WITH h AS (
    SELECT DISTINCT harvest_id, field_id, crop_type_id, harvest_date, quantity, unit_type, grade_code FROM harvests
),
g AS (
    SELECT hh.*, f.member_id,
           CAST(year(hh.harvest_date) AS INTEGER) AS settlement_year,
           CAST(hh.quantity * CASE lower(rtrim(unit_type, ' ')) WHEN 'bushels' THEN CAST(1 AS DECIMAL(9,7)) WHEN 'tonnes' THEN CAST(36.7437 AS DECIMAL(9,7)) WHEN 'hundredweight' THEN CAST(1.667 AS DECIMAL(9,7)) WHEN 'kilograms' THEN CAST(0.0367437 AS DECIMAL(9,7)) ELSE CAST(1 AS DECIMAL(9,7)) END AS DECIMAL(12,2)) AS yb,
           CASE WHEN regexp_full_match(trim(hh.grade_code, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(TRY_CAST(trim(hh.grade_code, ' ') AS DECIMAL(5,2)) * 100 AS BIGINT) END AS grade_h
    FROM h hh JOIN farm_fields f ON f.field_id = hh.field_id
),
my AS (
    SELECT member_id, settlement_year, CAST(SUM(yb) AS DECIMAL(12,2)) AS total_yield,
           SUM(grade_h) AS s, COUNT(grade_h) AS n
    FROM g WHERE settlement_year IS NOT NULL GROUP BY member_id, settlement_year
),
graded AS (
    SELECT member_id, settlement_year, total_yield,
           CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS average_grade
    FROM my
),
mult AS (
    SELECT *, CAST(CASE WHEN average_grade >= 90 THEN 1.150 WHEN average_grade >= 80 THEN 1.100
                        WHEN average_grade >= 70 THEN 1.050 ELSE 1.000 END AS DECIMAL(5,3)) AS quality_multiplier
    FROM graded
),
crop_tot AS (
    SELECT member_id, crop_type_id, SUM(yb) AS total_yield FROM g GROUP BY member_id, crop_type_id
),
dom AS (
    SELECT member_id, crop_type_id, CAST(total_yield AS DECIMAL(22,2)) AS total_yield FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY total_yield DESC, crop_type_id) AS rk
        FROM crop_tot) WHERE rk = 1
),
q AS (SELECT *, CAST(year(market_date) AS INTEGER) AS settlement_year FROM commodity_prices),
yep AS (
    SELECT settlement_year, crop_type_id, market_date, price_id, price_per_bushel FROM (
        SELECT q.*, row_number() OVER (PARTITION BY q.settlement_year, q.crop_type_id ORDER BY q.price_id DESC) AS rk
        FROM q JOIN (SELECT settlement_year, MAX(market_date) AS d FROM q GROUP BY settlement_year) l
          ON l.settlement_year = q.settlement_year AND l.d = q.market_date) WHERE rk = 1
)
SELECT member_id, crop_type_id, total_yield FROM dom
