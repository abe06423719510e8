"""Structured Streaming form of the gated run over landed JSON-lines files."""
