"""Row-level column expressions for rules, timestamps, numbers and JSON."""
