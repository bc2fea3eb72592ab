SELECT * FROM sensor_readings WHERE occupancy_rate > 20 AND isfinite(occupancy_rate)
