-- uses: season_box_stats
SELECT sku, iso_week, season, sales, promo_flag, if(is_high, 'high', 'low') AS side,
       if(is_high, whisker_high, whisker_low) AS whisker
FROM season_fences JOIN season_box_stats USING (sku, season)
WHERE is_low OR is_high
