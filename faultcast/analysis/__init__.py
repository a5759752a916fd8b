"""Reports on feed quality, outages and model behaviour."""
