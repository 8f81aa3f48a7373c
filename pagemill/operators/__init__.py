"""DataFrame-to-DataFrame operators: extraction, joins, aggregates, windows and rendering."""
