"""Models and patterns learned from traffic data."""
