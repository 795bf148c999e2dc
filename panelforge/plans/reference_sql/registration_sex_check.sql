SELECT * FROM (
    SELECT year, practice_code, lsoa_code,
        sum(patients) FILTER (WHERE sex = 'ALL') AS all_patients,
        sum(patients) FILTER (WHERE sex = 'MALE') AS male_patients,
        sum(patients) FILTER (WHERE sex = 'FEMALE') AS female_patients
    FROM registrations
    GROUP BY year, practice_code, lsoa_code
) WHERE all_patients IS NULL OR male_patients IS NULL OR female_patients IS NULL
    OR abs(all_patients - male_patients - female_patients) > 0.5
