"""Sinks: curated-table versions, staging, JSON-lines landing, record posting."""
