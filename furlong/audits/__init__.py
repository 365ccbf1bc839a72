"""Read-only audits of the landed and raw data for gaps, data loss, changes and inconsistencies."""
