"""Predefined jobs. Each takes a SparkSession and a source directory, and returns a DataFrame.

Additional parameters are optional and default to the values in :mod:`stockledger.plans.defaults`.
Each job has an accompanying ``.sql`` file of the same name that defines its result in plain SQL.
"""
