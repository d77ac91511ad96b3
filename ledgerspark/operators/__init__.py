"""Domain-agnostic DataFrame operators for joins, versioning, running totals and graphs."""
