"""Financial and dashboard reports built on the fact and merchant tables."""
