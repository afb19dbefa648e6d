"""Column expressions shared by the jobs: dates, labels, list text, envelopes."""
