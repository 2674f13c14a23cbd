"""Query plan helpers that stay distributed under heavy key skew."""
