"""DataFrame-to-DataFrame operators that handle key skew."""
