"""Structured Streaming jobs over spooled files: archiving, URL windows, word counts."""
