SELECT geography, month_start, rate, unemployed, labour_force,
    round(derived + sign(derived) * 1e-9, 2) AS derived_rate
FROM reconciled
WHERE rate_is_off
