"""DataFrame operators: dimensions, monthly history, encoding, features, quality, roll-ups, models."""
