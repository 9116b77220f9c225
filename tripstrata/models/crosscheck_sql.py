"""DuckDB reference queries that the tests use to cross-check models with exactly defined results."""

from tripstrata.sources.crosscheck_sql import TRIPS_CTE

ZONE_COLLAPSE_DATES = f"""{TRIPS_CTE}, pickups AS (
    SELECT mode, pu_location_id, day - DATE '2019-01-31' AS cut FROM study_trips
    WHERE year <= 2020 AND pu_location_id IS NOT NULL
), series AS (
    SELECT mode, pu_location_id, count(*) AS total FROM pickups GROUP BY ALL HAVING total >= 30
), every_cut AS (
    SELECT s.*, sum(count(p.cut)) OVER (PARTITION BY s.mode, s.pu_location_id ORDER BY s.cut) AS earlier
    FROM (SELECT *, unnest(range(1, 701)) AS cut FROM series) s
    LEFT JOIN pickups p ON p.mode = s.mode AND p.pu_location_id = s.pu_location_id AND p.cut = s.cut
    GROUP BY s.mode, s.pu_location_id, s.total, s.cut
)
SELECT mode, pu_location_id, DATE '2019-02-01' + cut::INTEGER AS change_day, earlier / cut AS mean_before,
    (total - earlier) / (700 - cut) AS mean_after
FROM every_cut WHERE cut BETWEEN 28 AND 672
QUALIFY 1 = row_number() OVER (
    PARTITION BY mode, pu_location_id
    ORDER BY (earlier * earlier * (700 - cut) + (total - earlier) * (total - earlier) * cut) * 1000000000000
        // (cut * (700 - cut)) DESC, cut
)
"""
