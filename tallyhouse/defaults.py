"""Default job parameters.

Jobs never read the system clock or use unseeded randomness, so reruns and backfills are deterministic.
"""

from datetime import date

TODAY = date(2024, 3, 1)
LAUNCH_DATE = date(2021, 3, 1)
SEED = 42

# A user counts as monthly active for this many days after a todo, and as churned after that.
ACTIVE_DAYS = 30

# A new user counts as activated if they are active on four of their first seven days.
ACTIVATION_DAYS = 4
FIRST_WEEK_DAYS = 7
