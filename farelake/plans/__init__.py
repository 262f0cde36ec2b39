"""Batch jobs that load and maintain the lakehouse layers."""
