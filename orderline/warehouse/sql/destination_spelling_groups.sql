WITH RECURSIVE destinations AS MATERIALIZED (
    SELECT market, region, country, state, city, sum(lines)::BIGINT AS line_count,
           lower(city) AS spelling, row_number() OVER () AS id
    FROM (SELECT *, 1 AS lines FROM (${staged_destinations})
          UNION ALL
          SELECT * EXCLUDE geography_id, 0 FROM dim_geography)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY market, region, country, state, city
), shortened AS (
    -- The spelling without its first character, without its second, and so on.
    SELECT *, [left(spelling, n) || substr(spelling, n + 2) FOR n IN range(length(spelling))] AS cuts
    FROM destinations
), links AS (
    SELECT a.id, b.id AS peer
    FROM shortened AS a JOIN shortened AS b USING (market, region, country, state)
    WHERE list_contains(a.cuts, b.spelling) OR list_contains(b.cuts, a.spelling)
       OR list_contains([pair[1] = pair[2] FOR pair IN list_zip(a.cuts, b.cuts)], true)
), reached (id, member) AS (
    SELECT id, id FROM destinations
    UNION
    SELECT reached.id, peer FROM reached JOIN links ON links.id = member
), groups AS (
    SELECT reached.id, count(*) AS group_size, first(city ORDER BY line_count DESC, city) AS main_city
    FROM reached JOIN destinations ON destinations.id = member
    GROUP BY reached.id
)
SELECT * EXCLUDE (id, spelling) FROM destinations JOIN groups USING (id)
