-- include: vertices
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS w FROM nbrs
