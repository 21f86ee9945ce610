"""Partner marketing analytics on Spark.

The package turns a messy daily partner feed (clicks, conversions, revenue and
commission) into a validated star schema with a quarantine of rejected rows,
and answers the program's business questions over that star: partner health,
revenue concentration, campaign effectiveness, return on commission, monthly
trends and backtested revenue forecasts.

Every operator takes and returns Spark DataFrames, so the work is planned by
Catalyst and runs distributed; only the modules in ``sources`` and
``streaming`` and the jobs in ``plans`` write anything.
"""

__all__ = ["schemas"]
