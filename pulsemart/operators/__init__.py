"""DataFrame operators for conforming, row numbering, key lookups and star schema aggregation."""
