"""The append-only store and its derived typed, keyed, dimensional and relational tables."""
