"""Data-quality rules, the gate that blocks failing batches, and audits of the loaded data."""
