"""The standard reports over published tables."""
