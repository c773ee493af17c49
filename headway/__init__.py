"""headway: transit punctuality analytics on Spark.

The library turns landed transit inputs (timetable archives, realtime trip and
vehicle feeds, weather and holiday payloads, and tables of API requests) into
delay observations, route and bucket statistics, training features, delay
predictions and network answers (departures, live delays, nearby stops, trip
detail, vehicle positions).  Every operator is a function from DataFrames to
DataFrames, so a whole job is one lazy plan that Catalyst optimises and the
cluster executes; stateful jobs write Parquet tables under a shared folder.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
