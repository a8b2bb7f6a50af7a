"""Building-energy analytics on Spark.

Loads smart-meter readings, the building register and hourly weather; links
them by normalised name and by hour; rolls usage up by hour, day and month;
compares sites by energy per square metre; finds the site-months behind most
of the excess; fits a linear model; and builds dashboard tables and reports.
Every step is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
