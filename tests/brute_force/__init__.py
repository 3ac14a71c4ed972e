"""Brute-force reference implementations of the jobs: row by row, on a DOM tree, without Spark.

Each job's reference function takes the tables as lists of dicts and returns the expected rows.
"""
