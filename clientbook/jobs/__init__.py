"""Jobs that write to a store. Each job commits its tables atomically and is safe to rerun."""
