"""Default timestamps for time-dependent jobs.

Jobs never read the system clock, so reruns are deterministic. These defaults suit the March 2026 export;
override them per job with a keyword argument or command-line option.
"""

from datetime import datetime

AS_OF = datetime(2026, 3, 15, 12)
NEW_RATINGS_SINCE = datetime(2026, 3, 1)
REVENUE_SNAPSHOT_BEFORE = datetime(2026, 2, 20)
TRAIN_BEFORE = datetime(2026, 1, 1)
