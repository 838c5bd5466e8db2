SELECT geography, month_start, industry_sum, total, round(100 * excess + sign(excess) * 1e-9, 2) AS diff_pct
FROM reconciled
WHERE sum_is_off
