"""Convert raw text tables to typed, normalised tables without dropping rows or failing on malformed values."""
