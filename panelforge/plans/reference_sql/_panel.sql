-- include: totals
, regs AS (
    SELECT year, practice_code, lsoa_code, patients FROM registrations WHERE sex = 'ALL'
), ptot AS (
    SELECT year, practice_code,
        CASE WHEN count(patients) = count(*) THEN sum(patients) END AS total
    FROM regs GROUP BY year, practice_code
), shares AS (
    SELECT r.year, r.practice_code, r.lsoa_code, r.patients,
        CASE WHEN t.total <> 0 THEN r.patients / t.total END AS share
    FROM regs r
    LEFT JOIN ptot t ON r.year IS NOT DISTINCT FROM t.year
        AND r.practice_code IS NOT DISTINCT FROM t.practice_code
), prev AS (
    SELECT year, practice_code, smokers, list_size,
        CASE WHEN smokers IS NULL THEN NULL
             WHEN list_size = 0 THEN CASE WHEN smokers > 0 THEN 0.0 END
             ELSE smokers / list_size END AS prevalence
    FROM (
        SELECT year, practice_code, smokers,
            coalesce(TRY_CAST(replace(trim(list_size_15plus), ',', '') AS DOUBLE), 0.0) AS list_size
        FROM smoking_register
    )
), lsoa_spend AS (
    SELECT s.lsoa_code, s.year,
        CASE WHEN count(s.share) = count(*) THEN sum(coalesce(t.items, 0) * s.share) END AS items,
        CASE WHEN count(s.share) = count(*) THEN sum(coalesce(t.quantity, 0) * s.share) END AS quantity,
        CASE WHEN count(s.share) = count(*) THEN sum(coalesce(t.cost, 0) * s.share) END AS cost
    FROM shares s
    LEFT JOIN totals t
        ON regexp_replace(s.practice_code, '^\s+|\s+$', '', 'g') IS NOT DISTINCT FROM t.practice_code
        AND s.year IS NOT DISTINCT FROM t.year
    GROUP BY s.lsoa_code, s.year
), lsoa_smoking AS (
    SELECT s.lsoa_code, s.year,
        CASE WHEN count(s.share) = count(*) THEN sum(coalesce(p.prevalence, 0) * s.share) END AS smok_rate,
        CASE WHEN count(s.patients) = count(*) THEN sum(s.patients) END AS patients
    FROM shares s
    LEFT JOIN prev p
        ON regexp_replace(s.practice_code, '^\s+|\s+$', '', 'g')
           IS NOT DISTINCT FROM regexp_replace(p.practice_code, '^\s+|\s+$', '', 'g')
        AND s.year IS NOT DISTINCT FROM p.year
    GROUP BY s.lsoa_code, s.year
), ao AS (
    SELECT *, row_number() OVER () AS rn FROM area_lookup
), hm AS (
    SELECT lsoa21cd, msoa21cd FROM (
        SELECT lsoa21cd, msoa21cd,
            row_number() OVER (PARTITION BY lsoa21cd ORDER BY count(*) DESC, min(rn)) AS r
        FROM ao GROUP BY lsoa21cd, msoa21cd
    ) WHERE r = 1
), hl AS (
    SELECT lsoa21cd, ladcd FROM (
        SELECT lsoa21cd, ladcd,
            row_number() OVER (PARTITION BY lsoa21cd ORDER BY count(*) DESC, min(rn)) AS r
        FROM ao GROUP BY lsoa21cd, ladcd
    ) WHERE r = 1
), hier AS (
    SELECT hm.lsoa21cd, hm.msoa21cd, hl.ladcd FROM hm JOIN hl USING (lsoa21cd)
), auth AS (
    SELECT msoa21cd, ladcd FROM (
        SELECT msoa21cd, ladcd,
            row_number() OVER (PARTITION BY msoa21cd ORDER BY count(*) DESC, min(lsoa21cd)) AS r
        FROM hier GROUP BY msoa21cd, ladcd
    ) WHERE r = 1 AND contains(msoa21cd, 'E')
), links AS (
    SELECT old_code, new_code FROM code_changes WHERE geo_level = 'LSOA'
), spend_new AS (
    SELECT l.new_code, a.year,
        (CASE WHEN count(a.items) = count(*) THEN sum(a.items) END) * count(*) AS items,
        (CASE WHEN count(a.quantity) = count(*) THEN sum(a.quantity) END) * count(*) AS quantity,
        (CASE WHEN count(a.cost) = count(*) THEN sum(a.cost) END) * count(*) AS cost
    FROM lsoa_spend a JOIN links l ON a.lsoa_code = l.old_code
    GROUP BY l.new_code, a.year
), msoa_spend AS (
    SELECT h.msoa21cd AS msoa_code, s.year,
        CASE WHEN count(s.items) = count(*) THEN sum(s.items) END AS msoa_items,
        CASE WHEN count(s.quantity) = count(*) THEN sum(s.quantity) END AS msoa_quantity,
        CASE WHEN count(s.cost) = count(*) THEN sum(s.cost) END AS msoa_cost
    FROM spend_new s LEFT JOIN hier h ON s.new_code IS NOT DISTINCT FROM h.lsoa21cd
    WHERE contains(h.msoa21cd, 'E') AND s.year BETWEEN 2022 AND 2025
    GROUP BY h.msoa21cd, s.year
), smok_new AS (
    SELECT l.new_code, a.year,
        CASE WHEN count(a.smok_rate * a.patients) = count(*) AND sum(a.patients) <> 0
             THEN sum(a.smok_rate * a.patients) / sum(a.patients) END AS rate,
        CASE WHEN count(a.patients) = count(*) THEN avg(a.patients) END AS weight
    FROM lsoa_smoking a JOIN links l ON a.lsoa_code = l.old_code
    GROUP BY l.new_code, a.year
), msoa_smoking AS (
    SELECT h.msoa21cd AS msoa_code, s.year,
        CASE WHEN count(s.rate * s.weight) = count(*) AND sum(s.weight) <> 0
             THEN sum(s.rate * s.weight) / sum(s.weight) END AS smokprev
    FROM smok_new s LEFT JOIN hier h ON s.new_code IS NOT DISTINCT FROM h.lsoa21cd
    WHERE contains(h.msoa21cd, 'E')
    GROUP BY h.msoa21cd, s.year
), mlinks AS (
    SELECT old_code, new_code FROM code_changes WHERE geo_level = 'MSOA'
), epc AS (
    SELECT l.new_code AS msoa_code, e.year,
        CASE WHEN count(e.all_dwellings) = count(*) THEN avg(e.all_dwellings) END AS epc_prop_c
    FROM energy_ratings e JOIN mlinks l ON e.msoa_code = l.old_code
    WHERE e.year IN (2022, 2023)
    GROUP BY l.new_code, e.year
    UNION ALL
    SELECT msoa_code, year, all_dwellings FROM energy_ratings
    WHERE year NOT IN (2022, 2023) OR year IS NULL
), hrows AS (
    SELECT ecode AS msoa_code, year,
        CASE WHEN trim(bp_pre_1900) = '-' THEN 0.0
             ELSE TRY_CAST(replace(trim(bp_pre_1900), ',', '') AS DOUBLE) END AS pre_1900,
        CASE WHEN trim(bp_1900_1918) = '-' THEN 0.0
             ELSE TRY_CAST(replace(trim(bp_1900_1918), ',', '') AS DOUBLE) END AS b_1900_1918,
        CASE WHEN trim(all_properties) = '-' THEN NULL
             ELSE TRY_CAST(replace(trim(all_properties), ',', '') AS DOUBLE) END AS all_props
    FROM housing_age WHERE geography = 'MSOA' AND band = 'All'
), hkept AS (
    SELECT * FROM hrows WHERE year IN (2022, 2023) AND msoa_code IN (SELECT new_code FROM mlinks)
    UNION ALL
    SELECT * FROM hrows WHERE year NOT IN (2022, 2023) OR year IS NULL
), pre1919 AS (
    SELECT msoa_code, year, CASE WHEN a <> 0 THEN (p + b) / a END AS pre1919_share
    FROM (
        SELECT msoa_code, year,
            CASE WHEN count(pre_1900) = count(*) THEN max(pre_1900) END AS p,
            CASE WHEN count(b_1900_1918) = count(*) THEN max(b_1900_1918) END AS b,
            CASE WHEN count(all_props) = count(*) THEN max(all_props) END AS a
        FROM hkept GROUP BY msoa_code, year
    )
), air AS (
    SELECT year, la_code, CASE WHEN count(pm25) = count(*) THEN avg(pm25) END AS pm25
    FROM air_quality WHERE year = 2022 GROUP BY year, la_code
    UNION ALL
    SELECT year, la_code, pm25 FROM air_quality WHERE year <> 2022 OR year IS NULL
), succ AS (
    SELECT DISTINCT old_code, new_code FROM code_changes WHERE geo_level = 'LAD'
), pm AS (
    SELECT a.year, coalesce(s.new_code, a.la_code) AS la_code, a.pm25
    FROM air a LEFT JOIN succ s ON a.la_code = s.old_code
    WHERE contains(a.la_code, 'E')
), cov AS (
    SELECT e.msoa_code, au.ladcd AS la_code, e.year, p.msoa_name, e.epc_prop_c, h.pre1919_share,
        p.total AS total_pop, p.perc_over_65, q.pm25
    FROM epc e
    LEFT JOIN population p ON e.msoa_code IS NOT DISTINCT FROM p.msoa_code AND e.year IS NOT DISTINCT FROM p.year
    LEFT JOIN pre1919 h ON e.msoa_code IS NOT DISTINCT FROM h.msoa_code AND e.year IS NOT DISTINCT FROM h.year
    LEFT JOIN auth au ON e.msoa_code IS NOT DISTINCT FROM au.msoa21cd
    LEFT JOIN pm q ON au.ladcd IS NOT DISTINCT FROM q.la_code AND e.year IS NOT DISTINCT FROM q.year
    WHERE contains(e.msoa_code, 'E')
)
-- include: prices
, panel AS (
    SELECT c.msoa_code, c.la_code, c.year, c.msoa_name, c.epc_prop_c,
        c.pre1919_share * 100 AS perc_pre_1919,
        c.perc_over_65 * 100 AS perc_over_65,
        c.total_pop, c.pm25,
        sm.smokprev * 100 AS msoa_smokprev,
        sp.msoa_items, sp.msoa_quantity, sp.msoa_cost,
        (CASE WHEN c.total_pop <> 0 THEN sp.msoa_cost / c.total_pop END) * 1000 AS cost_per_1000head,
        (CASE WHEN c.total_pop <> 0 THEN sp.msoa_items / c.total_pop END) * 1000 AS items_per_1000head,
        (CASE WHEN c.total_pop <> 0 THEN sp.msoa_quantity / c.total_pop END) * 1000 AS quant_per_1000head,
        pr.deflator,
        sp.msoa_cost * pr.to_2025 AS msoa_cost_real,
        (CASE WHEN c.total_pop <> 0 THEN sp.msoa_cost / c.total_pop END) * 1000 * pr.to_2025 AS cost_per_1000head_real
    FROM cov c
    LEFT JOIN msoa_smoking sm ON c.msoa_code IS NOT DISTINCT FROM sm.msoa_code AND c.year IS NOT DISTINCT FROM sm.year
    LEFT JOIN msoa_spend sp ON c.msoa_code IS NOT DISTINCT FROM sp.msoa_code AND c.year IS NOT DISTINCT FROM sp.year
    LEFT JOIN prices pr ON c.year IS NOT DISTINCT FROM pr.year
    WHERE c.year BETWEEN 2022 AND 2025
)
