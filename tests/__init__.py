"""Tests for the stock ledger library."""
