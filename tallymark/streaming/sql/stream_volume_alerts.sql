SELECT date, row_count, baseline_mean, baseline_std,
    if(row_count > baseline_mean, 'spike', 'drop') AS direction
FROM $volume_drift
WHERE abs(row_count - baseline_mean) > 3 * baseline_std
