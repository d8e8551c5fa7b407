"""Data sources and sinks: feed definitions, readers, the warehouse and scratch tables."""
