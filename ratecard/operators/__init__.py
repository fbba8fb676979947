"""DataFrame-to-DataFrame operators over tariff tables and decks."""
