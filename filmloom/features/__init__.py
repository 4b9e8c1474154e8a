"""Feature engineering for cleaned films. Statistics are fitted once and stored, never computed from scoring data."""
