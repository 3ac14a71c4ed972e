"""DuckDB reference queries that compute the relational jobs' results from the input tables.

Jobs never run these queries, which are written for clarity rather than scale. The tests compare
each job's output with the result of the query constant of the same name.
"""
