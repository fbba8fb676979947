"""Runnable jobs: read a tariff store folder, run one task, return a DataFrame.

Every job takes the Spark session and the folder holding the tables; optional
parameters have documented defaults derived from the data, so each job also
runs unattended.
"""
