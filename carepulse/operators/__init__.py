"""DataFrame operators over the star: each takes a ``Warehouse`` (or delivered lines) and returns a DataFrame."""
