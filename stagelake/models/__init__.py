"""Models of demand, trip duration, rider type, station usage and dashboard job runtime."""
