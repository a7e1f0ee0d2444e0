"""Reusable DataFrame operators: cleaning, change, streaks, geo, sketches."""
