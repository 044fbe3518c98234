"""Models trained on historical transactions and applied to incoming ones."""
