"""Approximate counts and quantiles with mergeable sketches when exact results are too expensive."""
