"""Reports on crawls, source health and the programme."""
