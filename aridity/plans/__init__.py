"""Load plans: schedules, backfills and the end-to-end runs built from the operators."""
