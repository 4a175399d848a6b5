"""Checks for fraud, misdirected payments and linked merchants."""
