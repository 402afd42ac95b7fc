"""DataFrame-to-DataFrame steps. Nothing here reads or writes storage."""
