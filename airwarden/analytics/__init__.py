"""Reports on readings, records, rules and alerts, implemented as DataFrame transformations."""
