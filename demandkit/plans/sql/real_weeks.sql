-- Every ISO week of the years 1900 to 2199.
SELECT (isoyear(day) * 100 + week(day))::INT AS iso_week, day::DATE AS monday
FROM range(DATE '1900-01-01', DATE '2199-12-29', INTERVAL 7 DAY) AS mondays(day)
