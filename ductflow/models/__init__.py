"""Models fitted to the telemetry: room behaviour, forecasts and node risk."""
