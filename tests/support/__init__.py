"""Shared test helpers: input builders, pure-Python reference implementations and assertions."""
