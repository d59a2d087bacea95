-- The 29 panel columns with missing values as zero.
SELECT coalesce(iso_code, '0') AS iso_code, coalesce(continent, '0') AS continent, coalesce(date, '0') AS date,
  CASE WHEN total_cases IS NULL OR isnan(total_cases) THEN 0.0 ELSE total_cases END AS total_cases,
  CASE WHEN total_cases_per_million IS NULL OR isnan(total_cases_per_million) THEN 0.0 ELSE total_cases_per_million END AS total_cases_per_million,
  CASE WHEN new_cases_per_million IS NULL OR isnan(new_cases_per_million) THEN 0.0 ELSE new_cases_per_million END AS new_cases_per_million,
  CASE WHEN total_tests IS NULL OR isnan(total_tests) THEN 0.0 ELSE total_tests END AS total_tests,
  CASE WHEN new_tests IS NULL OR isnan(new_tests) THEN 0.0 ELSE new_tests END AS new_tests,
  CASE WHEN total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand) THEN 0.0 ELSE total_tests_per_thousand END AS total_tests_per_thousand,
  CASE WHEN new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand) THEN 0.0 ELSE new_tests_per_thousand END AS new_tests_per_thousand,
  CASE WHEN new_tests_smoothed IS NULL OR isnan(new_tests_smoothed) THEN 0.0 ELSE new_tests_smoothed END AS new_tests_smoothed,
  CASE WHEN new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand) THEN 0.0 ELSE new_tests_smoothed_per_thousand END AS new_tests_smoothed_per_thousand,
  coalesce(tests_units, '0') AS tests_units,
  CASE WHEN stringency_index IS NULL OR isnan(stringency_index) THEN 0.0 ELSE stringency_index END AS stringency_index,
  CASE WHEN population IS NULL OR isnan(population) THEN 0.0 ELSE population END AS population,
  CASE WHEN population_density IS NULL OR isnan(population_density) THEN 0.0 ELSE population_density END AS population_density,
  CASE WHEN median_age IS NULL OR isnan(median_age) THEN 0.0 ELSE median_age END AS median_age,
  CASE WHEN aged_65_older IS NULL OR isnan(aged_65_older) THEN 0.0 ELSE aged_65_older END AS aged_65_older,
  CASE WHEN aged_70_older IS NULL OR isnan(aged_70_older) THEN 0.0 ELSE aged_70_older END AS aged_70_older,
  CASE WHEN gdp_per_capita IS NULL OR isnan(gdp_per_capita) THEN 0.0 ELSE gdp_per_capita END AS gdp_per_capita,
  CASE WHEN extreme_poverty IS NULL OR isnan(extreme_poverty) THEN 0.0 ELSE extreme_poverty END AS extreme_poverty,
  CASE WHEN cardiovasc_death_rate IS NULL OR isnan(cardiovasc_death_rate) THEN 0.0 ELSE cardiovasc_death_rate END AS cardiovasc_death_rate,
  CASE WHEN diabetes_prevalence IS NULL OR isnan(diabetes_prevalence) THEN 0.0 ELSE diabetes_prevalence END AS diabetes_prevalence,
  CASE WHEN female_smokers IS NULL OR isnan(female_smokers) THEN 0.0 ELSE female_smokers END AS female_smokers,
  CASE WHEN male_smokers IS NULL OR isnan(male_smokers) THEN 0.0 ELSE male_smokers END AS male_smokers,
  CASE WHEN handwashing_facilities IS NULL OR isnan(handwashing_facilities) THEN 0.0 ELSE handwashing_facilities END AS handwashing_facilities,
  CASE WHEN hospital_beds_per_thousand IS NULL OR isnan(hospital_beds_per_thousand) THEN 0.0 ELSE hospital_beds_per_thousand END AS hospital_beds_per_thousand,
  CASE WHEN life_expectancy IS NULL OR isnan(life_expectancy) THEN 0.0 ELSE life_expectancy END AS life_expectancy,
  CASE WHEN new_cases IS NULL OR isnan(new_cases) THEN 0.0 ELSE new_cases END AS new_cases
FROM case_reports
