"""The lyrics warehouse: storage layout, batch stages, runner and queries."""
