"""The warehouse layers, each a set of functions from a Lake to a DataFrame."""
