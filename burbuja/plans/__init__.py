"""Batch jobs that build and maintain the warehouse tables."""
