"""Batch jobs that load drops, maintain the clean tables and publish the cost table."""
