-- Share of NULL (or NaN in floating columns) per column of the report lines.
WITH f AS (
SELECT
  avg(CASE WHEN iso_code IS NULL THEN 1.0 ELSE 0.0 END) AS iso_code,
  avg(CASE WHEN continent IS NULL THEN 1.0 ELSE 0.0 END) AS continent,
  avg(CASE WHEN location IS NULL THEN 1.0 ELSE 0.0 END) AS location,
  avg(CASE WHEN date IS NULL THEN 1.0 ELSE 0.0 END) AS date,
  avg(CASE WHEN total_cases IS NULL OR isnan(total_cases) THEN 1.0 ELSE 0.0 END) AS total_cases,
  avg(CASE WHEN total_cases_per_million IS NULL OR isnan(total_cases_per_million) THEN 1.0 ELSE 0.0 END) AS total_cases_per_million,
  avg(CASE WHEN new_cases_per_million IS NULL OR isnan(new_cases_per_million) THEN 1.0 ELSE 0.0 END) AS new_cases_per_million,
  avg(CASE WHEN total_tests IS NULL OR isnan(total_tests) THEN 1.0 ELSE 0.0 END) AS total_tests,
  avg(CASE WHEN new_tests IS NULL OR isnan(new_tests) THEN 1.0 ELSE 0.0 END) AS new_tests,
  avg(CASE WHEN total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand) THEN 1.0 ELSE 0.0 END) AS total_tests_per_thousand,
  avg(CASE WHEN new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand) THEN 1.0 ELSE 0.0 END) AS new_tests_per_thousand,
  avg(CASE WHEN new_tests_smoothed IS NULL OR isnan(new_tests_smoothed) THEN 1.0 ELSE 0.0 END) AS new_tests_smoothed,
  avg(CASE WHEN new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand) THEN 1.0 ELSE 0.0 END) AS new_tests_smoothed_per_thousand,
  avg(CASE WHEN tests_units IS NULL THEN 1.0 ELSE 0.0 END) AS tests_units,
  avg(CASE WHEN stringency_index IS NULL OR isnan(stringency_index) THEN 1.0 ELSE 0.0 END) AS stringency_index,
  avg(CASE WHEN population IS NULL OR isnan(population) THEN 1.0 ELSE 0.0 END) AS population,
  avg(CASE WHEN population_density IS NULL OR isnan(population_density) THEN 1.0 ELSE 0.0 END) AS population_density,
  avg(CASE WHEN median_age IS NULL OR isnan(median_age) THEN 1.0 ELSE 0.0 END) AS median_age,
  avg(CASE WHEN aged_65_older IS NULL OR isnan(aged_65_older) THEN 1.0 ELSE 0.0 END) AS aged_65_older,
  avg(CASE WHEN aged_70_older IS NULL OR isnan(aged_70_older) THEN 1.0 ELSE 0.0 END) AS aged_70_older,
  avg(CASE WHEN gdp_per_capita IS NULL OR isnan(gdp_per_capita) THEN 1.0 ELSE 0.0 END) AS gdp_per_capita,
  avg(CASE WHEN extreme_poverty IS NULL OR isnan(extreme_poverty) THEN 1.0 ELSE 0.0 END) AS extreme_poverty,
  avg(CASE WHEN cardiovasc_death_rate IS NULL OR isnan(cardiovasc_death_rate) THEN 1.0 ELSE 0.0 END) AS cardiovasc_death_rate,
  avg(CASE WHEN diabetes_prevalence IS NULL OR isnan(diabetes_prevalence) THEN 1.0 ELSE 0.0 END) AS diabetes_prevalence,
  avg(CASE WHEN female_smokers IS NULL OR isnan(female_smokers) THEN 1.0 ELSE 0.0 END) AS female_smokers,
  avg(CASE WHEN male_smokers IS NULL OR isnan(male_smokers) THEN 1.0 ELSE 0.0 END) AS male_smokers,
  avg(CASE WHEN handwashing_facilities IS NULL OR isnan(handwashing_facilities) THEN 1.0 ELSE 0.0 END) AS handwashing_facilities,
  avg(CASE WHEN hospital_beds_per_thousand IS NULL OR isnan(hospital_beds_per_thousand) THEN 1.0 ELSE 0.0 END) AS hospital_beds_per_thousand,
  avg(CASE WHEN life_expectancy IS NULL OR isnan(life_expectancy) THEN 1.0 ELSE 0.0 END) AS life_expectancy,
  avg(CASE WHEN new_cases IS NULL OR isnan(new_cases) THEN 1.0 ELSE 0.0 END) AS new_cases,
  avg(CASE WHEN file_id IS NULL THEN 1.0 ELSE 0.0 END) AS file_id,
  avg(CASE WHEN loaded_at IS NULL THEN 1.0 ELSE 0.0 END) AS loaded_at
FROM case_reports
)
SELECT column_name, CAST(null_fraction AS DOUBLE) AS null_fraction
FROM f UNPIVOT (null_fraction FOR column_name IN (iso_code, continent, location, date, total_cases, total_cases_per_million, new_cases_per_million, total_tests, new_tests, total_tests_per_thousand, new_tests_per_thousand, new_tests_smoothed, new_tests_smoothed_per_thousand, tests_units, stringency_index, population, population_density, median_age, aged_65_older, aged_70_older, gdp_per_capita, extreme_poverty, cardiovasc_death_rate, diabetes_prevalence, female_smokers, male_smokers, handwashing_facilities, hospital_beds_per_thousand, life_expectancy, new_cases, file_id, loaded_at))
