-- uses: first_sales, week_seasons
SELECT * FROM first_sales LEFT JOIN week_seasons USING (iso_week)
