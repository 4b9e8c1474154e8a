"""The typed film catalogue: cleaning raw records, loading them, and keeping the stored table current."""
