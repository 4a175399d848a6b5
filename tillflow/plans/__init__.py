"""Jobs that load and maintain the stored bronze, fact and summary tables."""
