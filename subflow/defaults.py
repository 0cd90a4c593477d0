"""Default run parameters of the jobs.

The exports cover sends and charges up to 2024-12-31, so the jobs stamp a
run and take "today" at the first instant after the data ends.  Callers
pass their own values for any other snapshot.
"""

from datetime import date

RUN_STAMP = "2025-01-01T00:00:00+00:00"
AS_OF = date(2025, 1, 1)

# Churn is foretold for a day whose outcome the exports still show.
WARNING_DAY = date(2024, 10, 1)
