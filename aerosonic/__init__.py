"""aerosonic: join aircraft GPS tracks to acoustic monitoring data on Spark.

The library turns raw GPS fixes and sound-station positions into overflight
events (closest approach, time, speed, climb, bearing), seeds placeholder
annotations for the recorded hours, and reconciles analysts' finished
annotations back to the events.  Every operator takes and returns Spark
DataFrames and runs for all stations and flights in one job.
"""

__version__ = "0.1.0"
