"""DataFrame operators: change capture, joins, windows, rankings, ordered
per-key scans, event patterns and timers."""
