"""Models fitted on archived readings: thresholds, calibration, zones, climates and forecasts."""
