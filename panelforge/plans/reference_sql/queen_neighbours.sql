-- include: vertices
SELECT src, dst FROM nbrs
