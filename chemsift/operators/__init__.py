"""DataFrame -> DataFrame operators over the store, the queue and the poll log."""
