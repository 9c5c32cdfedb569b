SELECT * FROM {hour_delay_kpis} WHERE avg_delay_min IS NOT NULL ORDER BY avg_delay_min DESC, hour LIMIT 1
