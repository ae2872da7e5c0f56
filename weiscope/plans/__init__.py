"""The analyses.  Each function takes DataFrames and returns a DataFrame plan
without running it; `weiscope.plans.jobs` wires them to stored tables."""
