"""Jobs: silver and gold models, reports, analytics, feeds and the refresh."""
