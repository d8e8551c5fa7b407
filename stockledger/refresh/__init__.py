"""Refresh the warehouse tables from the ten source feeds."""
