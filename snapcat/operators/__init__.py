"""DataFrame operators: segment selection, completeness, merging, audits and analytics."""
