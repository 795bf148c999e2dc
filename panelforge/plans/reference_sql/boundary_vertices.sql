-- include: vertices
SELECT msoa21cd, part, ring, seq, x, y FROM vertices
