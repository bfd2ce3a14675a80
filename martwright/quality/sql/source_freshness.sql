SELECT *, (epoch_us(TIMESTAMP '2018-10-02 04:30:00') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 49 THEN 'error' WHEN age_hours > 25 THEN 'warn' ELSE 'pass' END AS status
FROM {last_loads}
