"""Batch jobs that load files into a warehouse and keep its tables up to date.

Every job is idempotent: rerunning it after an interruption neither loses nor duplicates rows.
"""
