WITH parts AS (
    SELECT msoa21cd, geometry, generate_subscripts(geometry, 1) AS pi FROM boundaries
), rings AS (
    SELECT msoa21cd, pi, geometry[pi] AS poly, generate_subscripts(geometry[pi], 1) AS ri FROM parts
), pts AS (
    SELECT msoa21cd, pi, ri, poly[ri] AS ring, generate_subscripts(poly[ri], 1) AS si FROM rings
), vertices AS (
    SELECT msoa21cd, CAST(pi - 1 AS INTEGER) AS part, CAST(ri - 1 AS INTEGER) AS ring, CAST(si - 1 AS INTEGER) AS seq,
        ring[si][1] AS x, ring[si][2] AS y
    FROM pts
), nbrs AS (
    SELECT DISTINCT a.msoa21cd AS src, b.msoa21cd AS dst
    FROM vertices a JOIN vertices b
      ON abs(a.x - b.x) <= 1e-6 AND abs(a.y - b.y) <= 1e-6 AND a.msoa21cd <> b.msoa21cd
)
