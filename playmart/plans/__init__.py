"""Warehouse jobs: setup, staging, star schema builds, incremental updates, reporting and teardown."""
