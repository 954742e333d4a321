"""skyroutes: airline origin-and-destination survey data on Spark.

The package loads quarterly survey archives into a partitioned landing table,
validates the market records against the airport and carrier dimensions, and
builds one weighted route network per (year, carrier): densely numbered airport
nodes, one link per airport pair, weighted by average miles or fare.  Networks
are available as DataFrames, as edge-list text objects, as sectioned text and as
node-link JSON, alongside graph analytics over them.

Every function takes and returns Spark DataFrames; nothing is collected to the
driver.
"""

from skyroutes.schemas import DEFAULT_CARRIERS, DEFAULT_YEAR, MARKET_COLUMNS

__all__ = ["DEFAULT_CARRIERS", "DEFAULT_YEAR", "MARKET_COLUMNS"]
