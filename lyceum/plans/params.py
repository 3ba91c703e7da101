"""Default parameters of the registered jobs."""

from __future__ import annotations

import datetime as dt

# Reference instant for jobs that stamp rows ("now" of a load run).
DEFAULT_AS_OF = dt.datetime(2026, 2, 1, 0, 0, 0)
# Seed for reproducible picks and samples.
DEFAULT_SEED = 42
