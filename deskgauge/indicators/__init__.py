"""The fifteen dashboard indicators, computed from cleaned feeds."""
