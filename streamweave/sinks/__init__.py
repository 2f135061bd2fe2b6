"""Output tables: the append-only table, the keyed table and the write audit log."""
