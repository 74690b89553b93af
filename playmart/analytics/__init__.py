"""Listening analytics on the staged history: audience, catalog, sessions, artist networks and estimates."""
