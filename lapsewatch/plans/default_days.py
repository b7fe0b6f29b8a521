"""Default dates for jobs with a date parameter, chosen for a history that ends in February 2017."""

from datetime import date

# The end of the first month with listening logs, and the last day of the history.
FIRST_SNAPSHOT = date(2016, 9, 30)
HISTORY_END = date(2017, 2, 28)

# Two months are enough for a 30-day plan to expire and its grace period to end.
LABEL_CUTOFF = date(2016, 12, 31)
EARLIER_LABEL_CUTOFF = date(2016, 10, 31)
