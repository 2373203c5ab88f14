"""The reports. Each takes a :class:`~tillroll.sources.store.Store` (and parameters) and
returns a lazy DataFrame; nothing runs until an action."""
