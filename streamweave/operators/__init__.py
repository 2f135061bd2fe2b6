"""DataFrame operators: routing and parsing records, joins, dedupe and latest-version rules."""
