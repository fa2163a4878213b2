"""DataFrame-to-DataFrame operators: dedup, lookup joins, unions, checks and table maintenance."""
