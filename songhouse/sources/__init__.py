"""Reading raw tables and writing warehouse tables, exports and serving tables."""
