"""Analytics and table maintenance for stored device and node readings."""
