"""The jobs: cleaning, staging, dimensions, facts, the warehouse refresh and the reports."""
