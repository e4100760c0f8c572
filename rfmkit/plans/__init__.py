"""Query plans built with the DataFrame API: profile, segments, reports, lifetime value and more."""
