"""Logs, metrics, alerts and traces for the warehouse's jobs and services."""
