"""Batch jobs that populate the bronze, silver and gold layers."""
