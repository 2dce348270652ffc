"""Reports on letter volume, timeliness and wording."""
