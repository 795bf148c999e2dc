-- include: panel
SELECT year, practice_code, smokers, list_size, prevalence FROM prev
