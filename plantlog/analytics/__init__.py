"""Time-series analysis, profiles and models over stored readings."""
