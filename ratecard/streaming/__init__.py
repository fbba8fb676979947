"""Structured Streaming intake of uploaded decks."""
