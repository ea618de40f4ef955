"""Metrics for dashboards and alerts, computed from stored bars."""
