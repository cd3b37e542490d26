"""Monthly tax return jobs: amendments, variations, validation checks and totals."""
