"""DataFrame operators: cleaning, joins, aggregates, windows, text, user functions."""
