"""Default run parameters of the jobs.

The shipped shop extract covers activity up to 2025-07-01; jobs default to
reporting as of that day and pass dates as literals, so the optimizer folds them.
"""

import datetime as dt

AS_OF = dt.date(2025, 7, 1)
# Run time checked for orders stamped in the future.
FUTURE_ORDERS_RUN_TS = dt.datetime(2025, 7, 2)
# Run time at which landed-table freshness is judged.
FRESHNESS_RUN_TS = dt.datetime(2025, 7, 3)
# Instant of the point-in-time catalog lookup.
PRICE_AS_OF_TS = dt.datetime(2025, 6, 28, 12)
# Customers are scored by their orders before this time; 90 days of orders after it show who left.
CHURN_CUTOFF = dt.datetime(2025, 4, 2)
