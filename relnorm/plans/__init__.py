"""Plans: the shop migration and the jobs built on it."""
