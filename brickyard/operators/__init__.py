"""Reusable DataFrame -> DataFrame building blocks: dedup by aggregate, runs and
streaks, slowly changing dimensions, period spines, grouping sets, salted
aggregates and joins, range lookups, date lists and array facts, typed
records and data-quality checks."""
