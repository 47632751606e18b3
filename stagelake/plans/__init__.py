"""DataFrame transformations that build views and reports over trips, weather, logs and entitlements."""
