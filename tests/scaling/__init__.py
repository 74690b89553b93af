"""Tests for job cost: rows and bytes transferred, and per-task load."""
