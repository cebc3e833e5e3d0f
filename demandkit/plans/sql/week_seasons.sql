SELECT iso_week, season
FROM season_calendar
QUALIFY row_number() OVER (PARTITION BY iso_week ORDER BY row_no) = 1
