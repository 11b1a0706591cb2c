"""pumpline: sensor time series of pumped pipe networks as Spark DataFrame jobs.

The library turns irregular flow and pressure readings from a telemetry warehouse into regular
15-minute series, reports data coverage, gives every value a quality code, computes each area's
flow balance, fits many small pressure-drop regressions at once and gives the expected pressure
at every pressure point with an empirical uncertainty band.

Every function takes and returns DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
