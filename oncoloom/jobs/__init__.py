"""Batch jobs that write data: ingest, validated release and exports."""
