"""Business reports and dataset-level jobs."""
