"""Reports on best years, sectors, quarterly changes and population."""
