"""blockcast: Spark jobs that prepare and forecast large panels of hourly and monthly time series.

The library ingests archived population deliveries, cleans and regroups their columns, loads
a block dimension and fact tables, checks each series for completeness, builds calendar
features and history windows, and produces and scores multi-horizon quantile forecasts.
Every job is a DataFrame plan: Catalyst and Spark's shuffle do the heavy lifting.
"""

__version__ = "0.4.0"
