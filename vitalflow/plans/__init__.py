"""Jobs that read feeds, write summary tables and report what they did."""
