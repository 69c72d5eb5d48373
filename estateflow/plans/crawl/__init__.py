"""Jobs that plan crawl runs and audit their results."""
