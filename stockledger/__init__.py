"""Spark jobs for stock analytics across a multi-store retail chain."""
