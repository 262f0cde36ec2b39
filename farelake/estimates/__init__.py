"""Approximate aggregates with a stated error, for when exact results require shuffling all trips."""
