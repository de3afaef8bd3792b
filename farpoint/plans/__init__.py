"""End-to-end plans: clustering recipes, detection, sweeps and run-report analyses."""
