-- The most visited district and mall, each with its share of the visits that have one.
WITH visits AS (
    SELECT DISTINCT id, ticket, place_id, district, mall
    FROM year_lines JOIN places USING (company_id, place_id) WHERE ticket IS NOT NULL
), districts AS (
    SELECT id, district AS top_district, count(*) / sum(count(*)) OVER (PARTITION BY id) AS district_share
    FROM visits WHERE district IS NOT NULL GROUP BY id, district
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, district)
), malls AS (
    SELECT id, mall AS top_mall, count(*) / sum(count(*)) OVER (PARTITION BY id) AS mall_share
    FROM visits WHERE mall IS NOT NULL GROUP BY id, mall
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, mall)
)
SELECT id, top_district, district_share, top_mall, mall_share, district AS home_district,
    top_district <> district AS shops_away
FROM (SELECT DISTINCT id FROM visits)
LEFT JOIN districts USING (id) LEFT JOIN malls USING (id) LEFT JOIN people USING (id)
