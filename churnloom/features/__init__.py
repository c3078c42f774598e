"""DataFrame transformations that build subscriber features."""
