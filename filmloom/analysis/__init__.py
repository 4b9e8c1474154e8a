"""Exploratory analysis of the catalogue. Duplicate films are included; NaN and infinities are treated as null."""
