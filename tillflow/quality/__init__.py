"""Data quality audits of the source feeds and of the records that loads drop or duplicate."""
