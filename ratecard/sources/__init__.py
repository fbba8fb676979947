"""Reading and writing tariff tables, deck files and rate sheets."""
