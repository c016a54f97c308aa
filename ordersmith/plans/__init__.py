"""Whole runs: the cleaning and analysis jobs, restartable runs and upserts."""
