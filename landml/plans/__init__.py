"""Jobs: each composes operators from raw landing tables to one result table."""
