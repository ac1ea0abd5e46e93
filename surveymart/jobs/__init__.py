"""Jobs that modify the warehouse: the weekly load, its recovery and retraction, merges and maintenance."""
