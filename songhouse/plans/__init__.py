"""Runnable jobs and reports: each reads the raw tables from a folder and returns a DataFrame."""
