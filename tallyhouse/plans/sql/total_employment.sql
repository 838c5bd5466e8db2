SELECT geography, left(month_start::TEXT, 7) AS month, value FROM totals WHERE indicator = 'Employment'
