"""DataFrame-to-DataFrame operators over reading feeds and summary tables."""
