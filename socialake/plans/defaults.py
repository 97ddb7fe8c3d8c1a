"""Default run parameters, used when a caller does not pass its own."""

# Latest instant a cleaned account, group or activity may carry (exclusive of later times).
AS_OF = "2024-05-01T00:00:00+00:00"

# Run day of the daily job and its extracts.
RUN_DAY = "2024-04-30"

# Run day of the relational daily extract used by the relational silver job.
RELATIONAL_DAY = "2024-04-15"

# First day reported by the activity listing.
ACTIVITY_START = "2024-04-01"

# Calendar span of signup cohorts.
COHORT_FIRST_DAY = "2024-03-01"
COHORT_LAST_DAY = "2024-04-30"

# Instant at which the cache state and feature tables are evaluated.
STATE_AS_OF = "2024-04-15T00:00:00+00:00"
