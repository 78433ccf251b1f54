"""hoopcast: head-to-head basketball analytics as Spark DataFrame jobs.

The package turns stored web pages and box-score documents into typed tables,
derives per-game rates, recent form and roster profiles, backtests win models
season by season and forecasts a ranked win-probability matrix for a field of
teams.  Every operator is a function from DataFrames to DataFrames, so the
work is planned by Catalyst and runs wherever the session runs.
"""

__version__ = "0.1.0"
