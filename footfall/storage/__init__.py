"""Storage layer for the event store, report results and the traffic star schema."""
