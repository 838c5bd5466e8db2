"""Reports over current facts, the landing history and the batch ledger."""
