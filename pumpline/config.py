"""Default parameters of the jobs. Each job takes them as keyword arguments."""

from datetime import datetime

# Length of the resampling bins, in minutes; bins start at midnight.
BIN_MINUTES = 15
# Pressure limits in kPa: values strictly above the upper or below the lower limit are flagged.
PRESSURE_LOWER = 100.0
PRESSURE_UPPER = 600.0
# Catalog kind that the pressure limits apply to (exact text).
PRESSURE_KIND = "Pressure"
# Two values closer than this count as equal in the stuck-value and change tests.
TOLERANCE = 1e-9
# Desired reading rate per signal and hour, for the density report.
TARGET_PER_HOUR = 60
# Number of prediction classes of the band and its percentiles.
BAND_CLASSES = 5
BAND_UPPER_Q = 0.95
BAND_LOWER_Q = 0.05
# Modelling period, both ends exclusive.
MODEL_START = datetime(2000, 1, 1)
MODEL_END = datetime(2100, 1, 1)
# Extraction chunk length in days.
CHUNK_DAYS = 60
# Default outage threshold for the gap report, in seconds.
GAP_SECONDS = 3600
# A signal is live at a time if it has a reading at most this many minutes away.
LIVE_MINUTES = 60
# Minimum run length of the stuck-value report.
STUCK_MIN_READINGS = 10

# Quality codes.
CODE_GOOD = 1
CODE_ABOVE = 2
CODE_BELOW = 3
CODE_CONSTANT = 4
CODE_EXCLUDED = 6
CODE_MISSING = 7

# Flow regimes of a pressure point.
FLOW = "Flow"
ZERO_FLOW = "ZeroFlow"
NO_FLOW = "NoFlow"

# Gap-fill methods accepted in the catalog; null means linear.
FILL_METHODS = ("linear", "time", "ffill", "pad", "bfill", "nearest", "zero", "slinear")
